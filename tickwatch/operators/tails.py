"""Tail shape of return distributions against the normal assumption of the 3-sigma rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.baselines import MIN_SAMPLES

# Share of a normal distribution within three standard deviations of its mean.
NORMAL_SHARE_WITHIN_3SD = 0.9973

# Quantiles for empirical bands with the same nominal coverage as 3 sigma.
LOW_Q, MEDIAN_Q, HIGH_Q = 0.0015, 0.5, 0.9985

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 20_000


def tail_report(returns: DataFrame, min_samples: int = MIN_SAMPLES,
                value: str = "percent_change") -> DataFrame:
    """Per code with >= min_samples returns: skewness, excess kurtosis, share within 3 s.

    Moments are partial aggregates.  share_within needs each code's mean and stdev, so
    a second pass joins them back (one row per code; AQE broadcasts it at run time) and
    counts.
    """
    stats = (returns.groupBy("code")
             .agg(F.count(value).alias("n"), F.avg(value).alias("m"),
                  F.stddev_samp(value).alias("s"), F.var_pop(value).alias("m2"),
                  F.skewness(value).alias("skewness"), F.kurtosis(value).alias("kurtosis"))
             .filter(F.col("n") >= min_samples))
    within = (F.abs(F.col(value) - F.col("m")) <= 3 * F.col("s")).cast("int")
    share = (returns.join(stats.select("code", "m", "s"), "code")
             .groupBy("code").agg(F.avg(within).alias("share_within")))
    degenerate = F.col("m2") == 0
    return (stats.join(share, "code")
            .select("code", "n",
                    F.when(~degenerate, F.col("skewness")).alias("skewness"),
                    F.when(~degenerate, F.col("kurtosis")).alias("kurtosis"),
                    "share_within", F.lit(NORMAL_SHARE_WITHIN_3SD).alias("expected_share")))


def tail_quantiles(returns: DataFrame, min_samples: int = MIN_SAMPLES,
                   value: str = "percent_change", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 0.15 %, 50 % and 99.85 % quantiles per code (mergeable sketch)."""
    q = F.percentile_approx(value, [LOW_Q, MEDIAN_Q, HIGH_Q], accuracy)
    return (returns.groupBy("code").agg(F.count(value).alias("n"), q.alias("q"))
            .filter(F.col("n") >= min_samples)
            .select("code", "n", F.col("q")[0].alias("q_low"), F.col("q")[1].alias("q_median"),
                    F.col("q")[2].alias("q_high")))
