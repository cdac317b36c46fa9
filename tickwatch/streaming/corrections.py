"""Bring the anomalies that a live stream stored into line with the full price history.

The stream differences quotes within each micro-batch, so it misses moves across batch edges
and judges others by the wrong predecessor.  A correction replaces the arrival buckets in which
its rows are wrong, as late messages do, so readers of the stored table need no change.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import decode as DEC
from tickwatch.operators import returns as R
from tickwatch.sources import schemas, storage, tables
from tickwatch.streaming import feeds as SF

CHANGES = schemas.columns("seq bigint, time bigint, code string, change string, percent_change double, "
                          "num_of_std_away double, old_percent_change double")


def true_anomalies(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Anomalies of the whole history, each judged by the baseline current when it arrived."""
    quotes = DEC.valid_rows(DEC.decode_stock(tables.stock_feed(spark, data_dir)), "arrival_ts").withColumn(
        "batch_start", F.coalesce(SF.arrival_bucket(F.col("arrival_ts")), F.lit(SF.NO_ARRIVAL)))
    return SF.detect_at_batch(R.percent_returns(quotes.drop("arrival_ts")), tables.snapshots(spark, data_dir), k)


def differences(true: DataFrame, stored: DataFrame) -> DataFrame:
    """What to insert, delete or update in ``stored`` to make it hold the rows of ``true``."""
    both = true.alias("new").join(stored.alias("old"), "seq", "full")
    change = (F.when(F.col("old.code").isNull(), "insert").when(F.col("new.code").isNull(), "delete")
              .when(F.col("new.percent_change") != F.col("old.percent_change"), "update"))
    either = [F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("time", "code", "batch_start")]
    return both.select("seq", *either, change.alias("change"), "new.percent_change", "new.num_of_std_away",
                       F.col("old.percent_change").alias("old_percent_change")).where("change is not null")


def correct(spark: SparkSession, path: str, true: DataFrame) -> DataFrame:
    """Make the stored anomalies at ``path`` those of ``true``, and return the log of changes.

    The log keeps the newest change of each row.  It is written before the table, so a run that
    stops between them is repeated as a whole; a run that finds nothing to change writes nothing.
    """
    version, staging = f"{time.time_ns():020d}-correction", f"{path}-staging/{uuid.uuid4().hex}"
    log_path = f"{path}-changes"
    try:
        true.write.parquet(f"{staging}/true")
        true = spark.read.parquet(f"{staging}/true")
        differences(true, SF.stored(spark, path, SF.with_bucket(schemas.ANOMALIES))).write.parquet(f"{staging}/changes")
        changes = spark.read.parquet(f"{staging}/changes")
        buckets = changes.select("batch_start").distinct()
        if not changes.isEmpty():
            logged = SF.stored(spark, log_path, SF.with_bucket(CHANGES)).join(buckets, "batch_start", "left_semi")
            SF.replace_buckets(changes.unionByName(logged.join(changes, "seq", "left_anti")), buckets, log_path, version)
            SF.replace_buckets(true.join(buckets, "batch_start", "left_semi"), buckets, path, version)
    finally:
        storage.remove_own_folder(spark, staging)
    return SF.stored(spark, log_path, CHANGES)
