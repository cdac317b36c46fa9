"""Pipeline stages shared by the named queries, over a folder of input tables.

Each function takes (spark, data_dir) and returns a lazy DataFrame; the queries compose
them, so Catalyst sees one plan per query and prunes what a query does not use.
The SQL fragments below state the same stages for DuckDB and serve as test oracles:
a query's oracle is ``WITH <fragments> <final select>`` over views named as the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.functions import timecols as TC
from tickwatch.operators import baselines as B
from tickwatch.operators import decode as DEC
from tickwatch.operators import detect as DET
from tickwatch.operators import returns as R
from tickwatch.operators import reports as REP
from tickwatch.sources import tables

# Dashboard defaults used by the reports: anomalies since 2025-03-17 00:00 New York time,
# scoring above 3 standard deviations.
SINCE_DATE = "2025-03-17"
SINCE_MS = TC.local_midnight_ms(SINCE_DATE)
INTENSITY = 3.0

# Fit time (epoch seconds) stamped on baselines fitted by the reports when none is given:
# 2025-03-29 00:00 UTC, after the last quote of the feed period.
DEFAULT_FIT_TIME = 1743206400


def decoded_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEC.decode_stock(tables.stock_feed(spark, data_dir))


def decoded_forex(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEC.decode_forex(tables.forex_feed(spark, data_dir))


def stock_quotes(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Distinct valid stock quotes."""
    return DEC.distinct_quotes(decoded_stock(spark, data_dir), *extra)


def forex_quotes(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return DEC.distinct_quotes(decoded_forex(spark, data_dir), *extra)


def stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock price rows over the whole history (de-duplication inside the shuffle)."""
    valid = DEC.valid_rows(decoded_stock(spark, data_dir))
    return R.stock_prices(R.percent_returns(valid))


def forex_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = DEC.valid_rows(decoded_forex(spark, data_dir))
    return R.forex_prices(valid)


def latest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.latest_snapshots(tables.snapshots(spark, data_dir))


def stock_anomalies(spark: SparkSession, data_dir: str, k: float = 3.0,
                    centered: bool = False) -> DataFrame:
    """Stock returns outside the current snapshot band of their code."""
    return DET.detect(stock_returns(spark, data_dir), latest_baselines(spark, data_dir), k,
                      centered)


def self_fitted(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Stock history judged against baselines fitted on that same history."""
    rets = stock_returns(spark, data_dir)
    return DET.detect(rets, B.fit_baselines(rets, DEFAULT_FIT_TIME), k)


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return REP.company_directory(tables.companies(spark, data_dir))


# --------------------------------------------------------------------------------------
# DuckDB oracle fragments (views named after the input tables).
# --------------------------------------------------------------------------------------

# Strict JSON object check: DuckDB's reader accepts a trailing comma, strict JSON does not.
_JSON_OK = ("coalesce(json_valid(payload), false) "
            "AND NOT regexp_matches(payload, ',\\s*\\}\\s*$') "
            "AND json_type(payload) = 'OBJECT'")

STOCK_DECODED_SQL = f"""
stock_msgs AS (SELECT DISTINCT msg_id, payload, arrival_ts FROM stock_feed),
stock_fields AS (
  SELECT msg_id, payload, arrival_ts, ok,
         CASE WHEN ok THEN payload->>'$.ticker' END AS ticker,
         CASE WHEN ok THEN payload->>'$.quote_time' END AS qt,
         CASE WHEN ok THEN payload->>'$.bid_price_4d' END AS bid4,
         CASE WHEN ok THEN payload->>'$.ask_price_4d' END AS ask4
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN {_JSON_OK} ELSE false END AS ok
        FROM stock_msgs)),
stock_typed AS (
  SELECT *, TRY_CAST(qt AS DOUBLE) AS qt_d, TRY_CAST(bid4 AS DOUBLE) AS bid_d,
         TRY_CAST(ask4 AS DOUBLE) AS ask_d
  FROM stock_fields),
stock_decoded AS (
  SELECT msg_id, payload, arrival_ts, msg_id AS seq,
         CAST(qt_d AS BIGINT) AS time,
         CASE WHEN ends_with(ticker, '.NB') THEN left(ticker, length(ticker) - 3) ELSE ticker END AS code,
         bid_d / 10000.0 AS bid_price, ask_d / 10000.0 AS ask_price,
         CASE WHEN NOT ok THEN 'bad_json'
              WHEN ticker IS NULL OR qt IS NULL OR bid4 IS NULL OR ask4 IS NULL THEN 'missing_field'
              WHEN length(ticker) = 0 OR qt_d IS NULL OR NOT isfinite(qt_d) OR qt_d <> floor(qt_d)
                   OR bid_d IS NULL OR NOT isfinite(bid_d) OR ask_d IS NULL OR NOT isfinite(ask_d)
                   THEN 'bad_value'
         END AS reason
  FROM stock_typed),
stock_quotes AS (
  SELECT seq, time, code, bid_price, ask_price, arrival_ts FROM stock_decoded WHERE reason IS NULL)
"""

FOREX_DECODED_SQL = f"""
forex_msgs AS (SELECT DISTINCT msg_id, payload, arrival_ts FROM forex_feed),
forex_fields AS (
  SELECT msg_id, payload, arrival_ts, ok,
         CASE WHEN ok THEN payload->>'$.time' END AS t,
         CASE WHEN ok THEN payload->>'$.code' END AS fcode,
         CASE WHEN ok THEN payload->>'$.bid_price' END AS bid_t,
         CASE WHEN ok THEN payload->>'$.ask_price' END AS ask_t
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN {_JSON_OK} ELSE false END AS ok
        FROM forex_msgs)),
forex_typed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,3}})?Z')
                 THEN TRY_CAST(replace(t, 'Z', '') AS TIMESTAMP) END AS ts,
         TRY_CAST(bid_t AS DOUBLE) AS bid_d, TRY_CAST(ask_t AS DOUBLE) AS ask_d
  FROM forex_fields),
forex_decoded AS (
  SELECT msg_id, payload, arrival_ts, msg_id AS seq, epoch_ms(ts) AS time, fcode AS code,
         bid_d AS bid_price, ask_d AS ask_price,
         CASE WHEN NOT ok THEN 'bad_json'
              WHEN t IS NULL OR fcode IS NULL OR bid_t IS NULL OR ask_t IS NULL THEN 'missing_field'
              WHEN length(fcode) = 0 OR ts IS NULL OR bid_d IS NULL OR NOT isfinite(bid_d)
                   OR ask_d IS NULL OR NOT isfinite(ask_d) THEN 'bad_value'
         END AS reason
  FROM forex_typed),
forex_quotes AS (
  SELECT seq, time, code, bid_price, ask_price, arrival_ts FROM forex_decoded WHERE reason IS NULL)
"""

STOCK_RETURNS_SQL = STOCK_DECODED_SQL + """,
stock_mid AS (
  SELECT *, (bid_price + ask_price) / 2 AS mid_price, ask_price - bid_price AS bid_ask_spread
  FROM stock_quotes),
stock_lagged AS (
  SELECT *, lag(mid_price) OVER (PARTITION BY code ORDER BY time, seq) AS lagged_price
  FROM stock_mid),
stock_returns AS (
  SELECT seq, time, code, bid_price, ask_price, mid_price, bid_ask_spread, lagged_price,
         (mid_price - lagged_price) / lagged_price * 100 AS percent_change
  FROM stock_lagged WHERE lagged_price IS NOT NULL AND lagged_price <> 0)
"""

FOREX_RETURNS_SQL = FOREX_DECODED_SQL + """,
forex_lagged AS (
  SELECT *, (bid_price + ask_price) / 2 AS mid_price, ask_price - bid_price AS bid_ask_spread,
         lag((bid_price + ask_price) / 2) OVER (PARTITION BY code ORDER BY time, seq) AS lagged_mid_price
  FROM forex_quotes),
forex_returns AS (
  SELECT seq, CAST(current_timestamp AS TIMESTAMP) AS processing_time, time, code,
         bid_price, ask_price, mid_price, bid_ask_spread, lagged_mid_price,
         (mid_price - lagged_mid_price) / lagged_mid_price * 100 AS percent_change
  FROM forex_lagged WHERE lagged_mid_price IS NOT NULL AND lagged_mid_price <> 0)
"""

LATEST_BASELINES_SQL = """
latest_baselines AS (
  SELECT fit_time AS time, code, mean, stdev FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fit_time DESC,
                                 stdev DESC NULLS LAST, mean DESC NULLS LAST) AS rn
    FROM stock_distributions) WHERE rn = 1)
"""

STOCK_ANOMALIES_SQL = STOCK_RETURNS_SQL + "," + LATEST_BASELINES_SQL + """,
stock_anomalies AS (
  SELECT r.seq, r.time, r.code, r.percent_change,
         CASE WHEN b.stdev <> 0 THEN abs(r.percent_change) / b.stdev END AS num_of_std_away
  FROM stock_returns r JOIN latest_baselines b ON r.code = b.code
  WHERE r.percent_change < b.mean - 3 * b.stdev OR r.percent_change > b.mean + 3 * b.stdev)
"""

SELF_FITTED_SQL = STOCK_RETURNS_SQL + """,
self_baselines AS (
  SELECT code, avg(percent_change) AS mean, stddev_samp(percent_change) AS stdev
  FROM stock_returns GROUP BY code HAVING count(*) >= 30),
self_fitted AS (
  SELECT r.seq, r.time, r.code, r.percent_change,
         CASE WHEN b.stdev <> 0 THEN abs(r.percent_change) / b.stdev END AS num_of_std_away
  FROM stock_returns r JOIN self_baselines b ON r.code = b.code
  WHERE r.percent_change < b.mean - 3 * b.stdev OR r.percent_change > b.mean + 3 * b.stdev)
"""

COMPANY_DIRECTORY_SQL = """
company_directory AS (
  SELECT symbol, name, sector, industry FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY row_no DESC) AS rn
    FROM nasdaq_companies WHERE symbol IS NOT NULL) WHERE rn = 1)
"""


def with_sql(fragments: str, final: str) -> str:
    """A complete oracle statement: ``WITH <fragments> <final>``.

    ``final`` may start with ``, name AS (...)`` to add common table expressions.
    """
    return "WITH " + fragments.strip().lstrip(",") + "\n" + final.strip()
