"""What is kept from a feed job's stored anomalies: running totals and closed bursts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.operators import detect as DET
from tickwatch.operators import reports as REP
from tickwatch.sources import schemas
from tickwatch.streaming import feeds as SF

TOTALS = (T.StructType().add("code", T.StringType()).add("x", T.DoubleType())
          .add("y", T.DoubleType()).add("z", T.LongType()))


@dataclass
class SymbolTotals:
    """Per-symbol totals of recent anomalies, kept per arrival hour.

    ``update`` runs after each micro-batch of a feed job (its ``after_batch``).  It counts
    only the hours the batch touched, and replaces their totals, so anomalies that are
    stored anew are never counted twice.
    """

    anomalies_path: str
    path: str
    since_ms: int
    intensity: float

    def update(self, spark: SparkSession, hours: list[int], version: str) -> None:
        buckets = spark.createDataFrame([(h * SF.HOUR_MS,) for h in hours], "batch_start bigint")
        located = T.StructType([*schemas.ANOMALIES.fields, T.StructField("arrival_hour", T.LongType())])
        anomalies = SF.stored(spark, self.anomalies_path, located, hours)
        recent = REP.recent(anomalies, self.since_ms, self.intensity)
        totals = REP.rollup(recent, "arrival_hour")
        SF.replace_buckets(
            totals.select("code", "x", "y", "z", (F.col("arrival_hour") * SF.HOUR_MS).alias("batch_start")),
            buckets, self.path, version)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per symbol: summed change x, summed signed score y, count z."""
        return (SF.stored(spark, self.path, TOTALS).groupBy("code")
                .agg(F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum("z").alias("z")))


def closed_bursts(anomalies: DataFrame, gap_ms: int = 1_800_000, min_count: int = 2,
                  delay_ms: int = 3_600_000) -> DataFrame:
    """Same-direction bursts that event time has passed.

    A burst is closed once the newest anomaly is more than ``gap_ms + delay_ms`` past its
    end.  Anomalies that come later still are not dropped: they correct it.
    """
    newest = anomalies.select(F.max("time")).scalar()
    return (DET.bursts(anomalies, gap_ms, min_count)
            .where(F.col("end_time") + gap_ms + delay_ms < newest))
