"""Baseline queries: fits, current snapshots, bands, replayed refits and tail shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import timecols as TC
from tickwatch.operators import baselines as B
from tickwatch.operators import tails as TL
from tickwatch.plans import common as C
from tickwatch.sources import tables


def symbol_baselines(spark: SparkSession, data_dir: str,
                     fit_time: int = C.DEFAULT_FIT_TIME) -> DataFrame:
    """Mean and sample stdev of percent change per symbol with at least 30 returns."""
    return B.fit_baselines(C.stock_returns(spark, data_dir), fit_time)


def baselines_for_listed_codes(spark: SparkSession, data_dir: str,
                               fit_time: int = C.DEFAULT_FIT_TIME) -> DataFrame:
    """symbol_baselines restricted to symbols of the company list (semi-join)."""
    listed = (
        tables.companies(spark, data_dir).select(F.col("symbol").alias("code")).distinct())
    return symbol_baselines(spark, data_dir, fit_time).join(listed, "code", "left_semi")


def latest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current baseline per code from the accumulated snapshot table."""
    return C.latest_baselines(spark, data_dir)


def sigma_bands(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Upper and lower k-sigma band per code from its current baseline."""
    return B.sigma_bands(C.latest_baselines(spark, data_dir), k)


def baseline_drift(spark: SparkSession, data_dir: str,
                   fit_time: int = C.DEFAULT_FIT_TIME) -> DataFrame:
    """Drift of each current snapshot from a fit on all stored returns (is a refit due?)."""
    fitted = B.fit_baselines(C.stock_returns(spark, data_dir), fit_time)
    return B.drift(C.latest_baselines(spark, data_dir), fitted, fit_time)


def rolling_refit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refit replayed: per code and UTC day, the baseline from earlier days only."""
    snaps = B.rolling_snapshots(C.stock_returns(spark, data_dir), TC.MS_PER_DAY)
    return snaps.select((F.col("period") / 1000).cast("bigint").alias("time"), "code", "mean",
                        "stdev", "n")


def tail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, excess kurtosis and share within 3 stdev per symbol."""
    return TL.tail_report(C.stock_returns(spark, data_dir))


def tail_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate extreme and median quantiles of returns per symbol."""
    return TL.tail_quantiles(C.stock_returns(spark, data_dir))


SYMBOL_BASELINES_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL,
    f"""SELECT CAST({C.DEFAULT_FIT_TIME} AS BIGINT) AS time, code, avg(percent_change) AS mean,
               stddev_samp(percent_change) AS stdev, count(*) AS n
        FROM stock_returns GROUP BY code HAVING count(*) >= 30""")

BASELINES_FOR_LISTED_CODES_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL,
    f"""SELECT CAST({C.DEFAULT_FIT_TIME} AS BIGINT) AS time, code, avg(percent_change) AS mean,
               stddev_samp(percent_change) AS stdev, count(*) AS n
        FROM stock_returns WHERE code IN (SELECT symbol FROM nasdaq_companies)
        GROUP BY code HAVING count(*) >= 30""")

LATEST_BASELINES_SQL = C.with_sql(C.LATEST_BASELINES_SQL, "SELECT * FROM latest_baselines")

SIGMA_BANDS_SQL = C.with_sql(
    C.LATEST_BASELINES_SQL,
    """SELECT code, mean, stdev, mean + 3 * stdev AS upper_limit, mean - 3 * stdev AS lower_limit
       FROM latest_baselines""")

BASELINE_DRIFT_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL + "," + C.LATEST_BASELINES_SQL,
    f"""SELECT f.code, b.time AS snapshot_time, b.mean AS snapshot_mean,
               b.stdev AS snapshot_stdev, f.n, f.mean AS fitted_mean, f.stdev AS fitted_stdev,
               CASE WHEN b.stdev <> 0 THEN (f.mean - b.mean) / b.stdev END AS mean_shift_sd,
               CASE WHEN b.stdev <> 0 THEN f.stdev / b.stdev END AS stdev_ratio,
               ({C.DEFAULT_FIT_TIME} - b.time) / 86400.0 AS age_days
        FROM (SELECT code, count(*) AS n, avg(percent_change) AS mean,
                     stddev_samp(percent_change) AS stdev
              FROM stock_returns GROUP BY code HAVING count(*) >= 30) f
        JOIN latest_baselines b ON f.code = b.code""")

ROLLING_REFIT_SNAPSHOTS_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL,
    """SELECT d.day_start // 1000 AS time, d.code, avg(r.percent_change) AS mean,
              stddev_samp(r.percent_change) AS stdev, count(*) AS n
       FROM (SELECT DISTINCT code, time // 86400000 * 86400000 AS day_start FROM stock_returns) d
       JOIN stock_returns r ON r.code = d.code AND r.time < d.day_start
       GROUP BY d.day_start, d.code HAVING count(*) >= 30""")

TAIL_REPORT_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL,
    """SELECT s.code, s.n,
              CASE WHEN s.m2 <> 0 THEN s.m3 / pow(s.m2, 1.5) END AS skewness,
              CASE WHEN s.m2 <> 0 THEN s.m4 / (s.m2 * s.m2) - 3 END AS kurtosis,
              s.share_within, 0.9973 AS expected_share
       FROM (SELECT r.code, count(*) AS n,
                    avg(pow(r.percent_change - b.m, 2)) AS m2,
                    avg(pow(r.percent_change - b.m, 3)) AS m3,
                    avg(pow(r.percent_change - b.m, 4)) AS m4,
                    avg(CASE WHEN abs(r.percent_change - b.m) <= 3 * b.s THEN 1.0 ELSE 0.0 END)
                      AS share_within
             FROM stock_returns r
             JOIN (SELECT code, avg(percent_change) AS m, stddev_samp(percent_change) AS s
                   FROM stock_returns GROUP BY code HAVING count(*) >= 30) b ON r.code = b.code
             GROUP BY r.code) s""")
