"""Anomaly detection against sigma bands, and bursts of same-direction anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators.sequence import carry_forward, previous_in_sequence

ANOMALY_COLUMNS = ["seq", "time", "code", "percent_change", "num_of_std_away"]

# Time slice for the burst chains (see operators.sequence).  Anomalies are sparse, so a
# coarser slice than for raw quotes keeps the small per-slice tables small.
BURST_BUCKET_MS = 3_600_000


def attach_bands(returns: DataFrame, bands: DataFrame) -> DataFrame:
    """Left-join each return to its code's band; codes without a baseline get NULLs.

    Bands hold one row per code, so Spark broadcasts them while they are small.
    """
    b = (bands.select("code", "upper_limit", "lower_limit", "stdev", "mean"))
    return returns.join(b, "code", "left")


def flag_outside(rows: DataFrame, k: float = P.DEFAULT_K, centered: bool = False) -> DataFrame:
    """Rows strictly outside mean +/- k * stdev, scored in standard deviations.

    Rows must carry mean and stdev.  The default score is abs(percent_change) / stdev
    (not centred on the mean, so it can be k or less); ``centered`` scores the distance
    from the mean instead.  A zero stdev leaves the score NULL.
    """
    pct, mean, stdev = F.col("percent_change"), F.col("mean"), F.col("stdev")
    outside = P.outside_band(pct, P.lower_limit(mean, stdev, k), P.upper_limit(mean, stdev, k))
    s = P.centered_score(pct, mean, stdev) if centered else P.score(pct, stdev)
    return rows.filter(outside).withColumn("num_of_std_away", s)


def detect(returns: DataFrame, baselines: DataFrame, k: float = P.DEFAULT_K,
           centered: bool = False) -> DataFrame:
    """Anomalies of ``returns`` against one baseline row per code (mean, stdev).

    Spark broadcasts the baselines when they are small, and otherwise splits skewed
    partitions of a shuffle join at run time.
    """
    joined = returns.join(baselines.select("code", "mean", "stdev"), "code", "inner")
    return flag_outside(joined, k, centered).select(*ANOMALY_COLUMNS)


def direction(pct) -> "F.Column":
    return F.when(pct > 0, F.lit("up")).when(pct < 0, F.lit("down"))


def bursts(anomalies: DataFrame, gap_ms: int, min_count: int,
           bucket_ms: int = BURST_BUCKET_MS) -> DataFrame:
    """Maximal chains of same-direction anomalies of one code, each within ``gap_ms``.

    Within (code, direction), ordered by (time, seq), a new chain starts when the time
    since the previous anomaly exceeds the gap.  Anomalies of the other direction do not
    split a chain; zero changes are ignored.  Chains with at least ``min_count`` members
    are reported with first/last time, count and summed percent change.  The chain scan
    is sliced by time (skew-safe) and the per-chain totals are a partial aggregate.
    """
    d = (anomalies.withColumn("direction", direction(F.col("percent_change")))
         .filter(F.col("direction").isNotNull())
         .select("code", "direction", "time", "seq", "percent_change"))
    keys, order = ["code", "direction"], ["time", "seq"]
    bucket = TC.bucket_of(F.col("time"), bucket_ms)
    prev = previous_in_sequence(d, keys, order, ["time"], bucket, prefix="prev_")
    starts = prev.withColumn(
        "chain_start",
        F.when(F.col("prev_time").isNull() | (F.col("time") - F.col("prev_time") > gap_ms),
               F.struct("time", "seq")))
    chained = carry_forward(starts, keys, order, "chain_start", bucket, "chain")
    return (chained.groupBy("code", "direction", "chain")
            .agg(F.count("*").alias("n"), F.min("time").alias("start_time"),
                 F.max("time").alias("end_time"), F.sum("percent_change").alias("total_change"))
            .filter(F.col("n") >= min_count)
            .select("code", "direction", "start_time", "end_time", "n", "total_change"))


def outside_quantile_band(returns: DataFrame, bands: DataFrame) -> DataFrame:
    """Returns strictly below q_low or above q_high of their code's empirical band.

    Where tails are fat, the k-sigma band flags more moves than its nominal coverage;
    quantile bands keep the flagged share at the chosen tail probability.  ``bands`` is
    derived in the same query, so it is left to AQE to broadcast at run time.
    """
    b = bands.select("code", "q_low", "q_high")
    return (returns.join(b, "code", "inner")
            .filter((F.col("percent_change") < F.col("q_low"))
                    | (F.col("percent_change") > F.col("q_high")))
            .select("seq", "time", "code", "percent_change", "q_low", "q_high"))
