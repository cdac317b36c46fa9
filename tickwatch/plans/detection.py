"""Detection queries: bands attached, anomalies (current, as-of, point-in-time), bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import timecols as TC
from tickwatch.operators import baselines as B
from tickwatch.operators import detect as DET
from tickwatch.operators import tails as TL
from tickwatch.plans import common as C
from tickwatch.sources import tables

# Burst parameters of the reports: anomalies at most 30 minutes apart, two or more.
BURST_GAP_MS = 1_800_000
BURST_MIN_COUNT = 2


def returns_with_bands(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Every stock return with its code's current band (NULL when there is no baseline)."""
    bands = B.sigma_bands(C.latest_baselines(spark, data_dir), k)
    return (DET.attach_bands(C.stock_returns(spark, data_dir), bands)
            .select("seq", "time", "code", "percent_change", "upper_limit", "lower_limit",
                    "stdev"))


def detect_anomalies(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Returns strictly outside the current k-sigma band, scored from zero."""
    return C.stock_anomalies(spark, data_dir, k)


def centered_anomaly_scores(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """The same anomalies, scored by distance from the mean."""
    return C.stock_anomalies(spark, data_dir, k, centered=True)


def self_fitted_anomalies(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """History judged against baselines fitted on the same history."""
    return C.self_fitted(spark, data_dir, k)


def anomalies_asof_baseline(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Each return judged against the snapshot current at its quote time."""
    rets = C.stock_returns(spark, data_dir)
    joined = B.attach_snapshot_asof(rets, tables.snapshots(spark, data_dir), F.col("time"))
    return (DET.flag_outside(joined, k)
            .select("seq", "time", "code", "percent_change", "num_of_std_away", "baseline_time"))


def _point_in_time(spark: SparkSession, data_dir: str, period_ms: int, k: float) -> DataFrame:
    rets = C.stock_returns(spark, data_dir)
    snaps = B.rolling_snapshots(rets, period_ms)
    joined = B.attach_period_snapshot(rets, snaps, period_ms)
    return DET.flag_outside(joined, k).select(*DET.ANOMALY_COLUMNS)


def point_in_time_anomalies(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """No look-ahead: each day's returns judged against a fit on earlier days."""
    return _point_in_time(spark, data_dir, TC.MS_PER_DAY, k)


def hourly_point_in_time_anomalies(spark: SparkSession, data_dir: str,
                                   k: float = 3.0) -> DataFrame:
    """No look-ahead with an hourly refit."""
    return _point_in_time(spark, data_dir, TC.MS_PER_HOUR, k)


def anomaly_bursts(spark: SparkSession, data_dir: str, gap_ms: int = BURST_GAP_MS,
                   min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Runs of same-direction anomalies of one symbol close together in time."""
    return DET.bursts(C.stock_anomalies(spark, data_dir), gap_ms, min_count)


def empirical_band_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns outside their symbol's empirical 0.15 % / 99.85 % quantile band."""
    rets = C.stock_returns(spark, data_dir)
    return DET.outside_quantile_band(rets, TL.tail_quantiles(rets))


RETURNS_WITH_BANDS_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL + "," + C.LATEST_BASELINES_SQL,
    """SELECT r.seq, r.time, r.code, r.percent_change, b.mean + 3 * b.stdev AS upper_limit,
              b.mean - 3 * b.stdev AS lower_limit, b.stdev
       FROM stock_returns r LEFT JOIN latest_baselines b ON r.code = b.code""")

DETECT_ANOMALIES_SQL = C.with_sql(C.STOCK_ANOMALIES_SQL, "SELECT * FROM stock_anomalies")

CENTERED_ANOMALY_SCORES_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL,
    """SELECT a.seq, a.time, a.code, a.percent_change,
              CASE WHEN b.stdev <> 0 THEN abs(a.percent_change - b.mean) / b.stdev END
                AS num_of_std_away
       FROM stock_anomalies a JOIN latest_baselines b ON a.code = b.code""")

SELF_FITTED_ANOMALIES_SQL = C.with_sql(C.SELF_FITTED_SQL, "SELECT * FROM self_fitted")

ANOMALIES_ASOF_BASELINE_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL,
    """, snaps AS (
         SELECT fit_time, code, mean, stdev FROM (
           SELECT *, row_number() OVER (PARTITION BY code, fit_time ORDER BY stdev DESC NULLS LAST,
                                        mean DESC NULLS LAST) AS rn
           FROM stock_distributions) WHERE rn = 1),
       matched AS (
         SELECT r.seq, r.time, r.code, r.percent_change, s.mean, s.stdev, s.fit_time
         FROM stock_returns r ASOF JOIN snaps s ON r.code = s.code AND r.time >= s.fit_time * 1000)
       SELECT seq, time, code, percent_change,
              CASE WHEN stdev <> 0 THEN abs(percent_change) / stdev END AS num_of_std_away,
              fit_time AS baseline_time
       FROM matched
       WHERE percent_change < mean - 3 * stdev OR percent_change > mean + 3 * stdev""")


def _point_in_time_sql(period_ms: int) -> str:
    return C.with_sql(
        C.STOCK_RETURNS_SQL,
        f""", periods AS (SELECT DISTINCT code, time // {period_ms} * {period_ms} AS p
                          FROM stock_returns),
           fits AS (
             SELECT d.code, d.p, avg(r.percent_change) AS mean,
                    stddev_samp(r.percent_change) AS stdev
             FROM periods d JOIN stock_returns r ON r.code = d.code AND r.time < d.p
             GROUP BY d.code, d.p HAVING count(*) >= 30)
           SELECT r.seq, r.time, r.code, r.percent_change,
                  CASE WHEN f.stdev <> 0 THEN abs(r.percent_change) / f.stdev END AS num_of_std_away
           FROM stock_returns r
           JOIN fits f ON f.code = r.code AND f.p = r.time // {period_ms} * {period_ms}
           WHERE r.percent_change < f.mean - 3 * f.stdev OR r.percent_change > f.mean + 3 * f.stdev
        """)


POINT_IN_TIME_ANOMALIES_SQL = _point_in_time_sql(TC.MS_PER_DAY)
HOURLY_POINT_IN_TIME_ANOMALIES_SQL = _point_in_time_sql(TC.MS_PER_HOUR)

ANOMALY_BURSTS_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL,
    f""", dir AS (
         SELECT *, CASE WHEN percent_change > 0 THEN 'up' ELSE 'down' END AS direction
         FROM stock_anomalies WHERE percent_change <> 0),
       marked AS (
         SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY code, direction ORDER BY time, seq)
                             <= {BURST_GAP_MS} THEN 0 ELSE 1 END AS is_start
         FROM dir),
       chained AS (
         SELECT *, sum(is_start) OVER (PARTITION BY code, direction ORDER BY time, seq
                                       ROWS UNBOUNDED PRECEDING) AS chain
         FROM marked)
       SELECT code, direction, min(time) AS start_time, max(time) AS end_time, count(*) AS n,
              sum(percent_change) AS total_change
       FROM chained GROUP BY code, direction, chain HAVING count(*) >= {BURST_MIN_COUNT}
    """)
