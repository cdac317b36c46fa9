"""Helpers the corpus operators share: table access, stored intermediates, Arrow mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwatch.session import run_dir, ship_package


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named table of a data folder, read through Spark, with only ``columns``."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(*columns) if columns else df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Cuts the lineage at a copy that every executor can read, so that losing an executor
    repeats only the work since this point.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df``; batches for which it gives None vanish."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None:
                yield out

    return map_partitions(df, run, schema)


def map_partitions(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package made available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)
