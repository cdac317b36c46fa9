"""Baselines: mean and sample standard deviation of returns per symbol.

All fits are partial-plus-final aggregates (map-side combine), so a symbol holding a large
share of the returns never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC

# Fewest returns a baseline may be fitted on (exactly this many qualifies).
MIN_SAMPLES = 30


def fit_baselines(returns: DataFrame, fit_time: int | Column,
                  min_samples: int = MIN_SAMPLES, value: str = "percent_change") -> DataFrame:
    """One row per code with at least ``min_samples`` returns: time, code, mean, stdev, n."""
    t = fit_time if isinstance(fit_time, Column) else F.lit(fit_time).cast("bigint")
    return (returns.groupBy("code")
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("stdev"))
            .filter(F.col("n") >= min_samples)
            .select(t.alias("time"), "code", "mean", "stdev", "n"))


def distinct_codes(returns: DataFrame) -> DataFrame:
    return returns.select("code").distinct()


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Current baseline per code: greatest fit_time, then greatest stdev, then mean.

    Struct ordering compares field by field with NULL lowest, which is the tie rule; exact
    duplicates collapse.  Returned as (time = fit_time in seconds, code, mean, stdev).
    """
    best = F.max(F.struct("fit_time", "stdev", "mean")).alias("b")
    return (snapshots.groupBy("code").agg(best)
            .select(F.col("b.fit_time").alias("time"), "code",
                    F.col("b.mean").alias("mean"), F.col("b.stdev").alias("stdev")))


def sigma_bands(baselines: DataFrame, k: float = P.DEFAULT_K) -> DataFrame:
    """Add upper_limit and lower_limit = mean +/- k * stdev (NULL when either is NULL)."""
    return baselines.select(
        "code", "mean", "stdev",
        P.upper_limit(F.col("mean"), F.col("stdev"), k).alias("upper_limit"),
        P.lower_limit(F.col("mean"), F.col("stdev"), k).alias("lower_limit"))


def snapshot_validity(snapshots: DataFrame) -> DataFrame:
    """Each distinct snapshot (code, fit_time) with the time it was replaced.

    Rows: code, valid_from (ms), valid_to (ms, NULL for the newest), mean, stdev,
    baseline_time (s).  Tied rows of one fit_time resolve as in ``latest_snapshots``.
    """
    per_fit = (snapshots.groupBy("code", "fit_time")
               .agg(F.max(F.struct("stdev", "mean")).alias("b")))
    w = Window.partitionBy("code").orderBy("fit_time")
    return per_fit.select(
        "code",
        (F.col("fit_time") * 1000).alias("valid_from"),
        (F.lead("fit_time").over(w) * 1000).alias("valid_to"),
        F.col("b.mean").alias("mean"), F.col("b.stdev").alias("stdev"),
        F.col("fit_time").alias("baseline_time"))


def attach_snapshot_asof(rows: DataFrame, snapshots: DataFrame, at: Column,
                         day_ms: int = TC.MS_PER_DAY) -> DataFrame:
    """Inner-join each row to its code's snapshot current at ``at`` (epoch ms).

    Current means the greatest fit_time with fit_time * 1000 <= at.  The snapshot table is
    small (symbols x fit runs), so both lookups are size-checked broadcasts and the large
    side is never shuffled: the newest snapshot of each code is joined on code alone
    (open-ended), and every older, closed validity interval is expanded into the UTC days
    it touches and joined on (code, day), so a row meets at most a couple of candidates.
    """
    valid = snapshot_validity(snapshots)
    keyed = rows.withColumn("_at", at).withColumn(
        "_day", F.floor(F.col("_at") / day_ms).cast("bigint"))

    newest = (valid.filter(F.col("valid_to").isNull()).select(
        F.col("code").alias("_n_code"), F.col("valid_from").alias("_n_from"),
        F.col("mean").alias("_n_mean"), F.col("stdev").alias("_n_stdev"),
        F.col("baseline_time").alias("_n_time")))
    closed = valid.filter(F.col("valid_to").isNotNull())
    first_day = F.floor(F.col("valid_from") / day_ms).cast("bigint")
    last_day = F.floor((F.col("valid_to") - 1) / day_ms).cast("bigint")
    closed = (closed.select(
        F.col("code").alias("_c_code"), F.explode(F.sequence(first_day, last_day)).alias("_c_day"),
        F.col("valid_from").alias("_c_from"), F.col("valid_to").alias("_c_to"),
        F.col("mean").alias("_c_mean"), F.col("stdev").alias("_c_stdev"),
        F.col("baseline_time").alias("_c_time")))

    j = keyed.join(newest, (F.col("code") == F.col("_n_code"))
                   & (F.col("_at") >= F.col("_n_from")), "left")
    j = j.join(closed, (F.col("code") == F.col("_c_code")) & (F.col("_day") == F.col("_c_day"))
               & (F.col("_at") >= F.col("_c_from")) & (F.col("_at") < F.col("_c_to")), "left")
    use_newest = F.col("_n_time").isNotNull()
    out = j.withColumns({
        "mean": F.when(use_newest, F.col("_n_mean")).otherwise(F.col("_c_mean")),
        "stdev": F.when(use_newest, F.col("_n_stdev")).otherwise(F.col("_c_stdev")),
        "baseline_time": F.coalesce(F.col("_n_time"), F.col("_c_time")),
    }).filter(F.col("baseline_time").isNotNull())
    return out.drop("_at", "_day", *[c for c in out.columns if c.startswith(("_n_", "_c_"))])


def period_moments(returns: DataFrame, period_ms: int, value: str = "percent_change") -> DataFrame:
    """n, mean and M2 (sum of squared deviations) of returns per (code, period start)."""
    return (returns.withColumn("period", TC.floor_to(F.col("time"), period_ms))
            .groupBy("code", "period")
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.var_pop(value).alias("var_pop")))


def rolling_snapshots(returns: DataFrame, period_ms: int = TC.MS_PER_DAY,
                      min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Baseline each code would have at the start of every period it has returns in.

    Uses only returns of earlier periods.  Per-period (n, mean, M2) come from one partial
    aggregate; the running combination is a window over that small table (at most one row
    per code and period), using moments centred on each code's first-period mean so the
    combined variance does not lose precision.
    Rows: period (ms), code, n, mean, stdev (sample).
    """
    m = period_moments(returns, period_ms)
    w_all = Window.partitionBy("code").orderBy("period")
    prior = w_all.rowsBetween(Window.unboundedPreceding, -1)
    pivot = F.first("mean").over(w_all.rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing))
    d = m.withColumn("pivot", pivot).withColumn("delta", F.col("mean") - F.col("pivot"))
    d = d.withColumns({
        "cum_n": F.sum("n").over(prior),
        "cum_s1": F.sum(F.col("n") * F.col("delta")).over(prior),
        "cum_s2": F.sum(F.col("n") * F.col("delta") * F.col("delta")).over(prior),
        "cum_m2": F.sum(F.col("var_pop") * F.col("n")).over(prior),
    })
    cum_delta = F.col("cum_s1") / F.col("cum_n")
    m2 = F.col("cum_m2") + F.col("cum_s2") - F.col("cum_n") * cum_delta * cum_delta
    return (d.filter(F.col("cum_n") >= min_samples)
            .select(F.col("period"), "code", F.col("cum_n").alias("n"),
                    (F.col("pivot") + cum_delta).alias("mean"),
                    F.sqrt(F.greatest(m2, F.lit(0.0)) / (F.col("cum_n") - 1)).alias("stdev")))


def attach_period_snapshot(returns: DataFrame, snapshots: DataFrame,
                           period_ms: int) -> DataFrame:
    """Inner-join each return to the rolling snapshot of its own period.

    The snapshot table is derived in the same query (one row per code and period), so it
    is not counted up front, which would run the returns lineage twice.  AQE sizes it at
    run time: it is broadcast when small, and otherwise a hot symbol's period is split
    across tasks by the skew-join handling.
    """
    keyed = returns.withColumn("period", TC.floor_to(F.col("time"), period_ms))
    snaps = snapshots.select("period", "code", "mean", "stdev")
    return keyed.join(snaps, ["code", "period"], "inner").drop("period")


def drift(snapshots_latest: DataFrame, fitted: DataFrame, fit_time: int) -> DataFrame:
    """How far each code's current snapshot is from a fit on the stored returns.

    Rows for codes with both: snapshot and fitted mean/stdev, n, the mean shift in
    snapshot standard deviations, the stdev ratio, and the snapshot's age in days at
    ``fit_time``.  Ratios are NULL when the snapshot stdev is 0 or NULL.
    """
    snap = snapshots_latest.select("code", F.col("time").alias("snapshot_time"),
                                   F.col("mean").alias("snapshot_mean"),
                                   F.col("stdev").alias("snapshot_stdev"))
    fit = fitted.select("code", "n", F.col("mean").alias("fitted_mean"),
                        F.col("stdev").alias("fitted_stdev"))
    sd = F.when(F.col("snapshot_stdev") != 0, F.col("snapshot_stdev"))
    return (fit.join((snap), "code", "inner")
            .select("code", "snapshot_time", "snapshot_mean", "snapshot_stdev", "n",
                    "fitted_mean", "fitted_stdev",
                    F.try_divide(F.col("fitted_mean") - F.col("snapshot_mean"), sd)
                    .alias("mean_shift_sd"),
                    F.try_divide(F.col("fitted_stdev"), sd).alias("stdev_ratio"),
                    ((F.lit(fit_time) - F.col("snapshot_time")) / 86400.0).alias("age_days")))
