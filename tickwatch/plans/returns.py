"""Return series: percent, day-scoped and log returns of stocks, and forex returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import timecols as TC
from tickwatch.operators import baselines as B
from tickwatch.operators import decode as DEC
from tickwatch.operators import returns as R
from tickwatch.operators.sequence import DEFAULT_BUCKET_MS
from tickwatch.plans import common as C


def percent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock price rows: percent change of mid against the previous quote."""
    return C.stock_returns(spark, data_dir)


def daily_scoped_returns(spark: SparkSession, data_dir: str,
                         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Percent returns whose lag restarts at each UTC day."""
    valid = DEC.valid_rows(C.decoded_stock(spark, data_dir))
    with_day = valid.withColumn("day", TC.utc_date(F.col("time")))
    rets = R.percent_returns(with_day, scope=["day"], bucket_ms=bucket_ms)
    return rets.select("seq", "time", "code", "day", "mid_price", "lagged_price",
                       "percent_change")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-log returns of the mid price over each symbol's whole history."""
    return R.log_returns(DEC.valid_rows(C.decoded_stock(spark, data_dir)))


def forex_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency-pair prices and percent changes, shaped as the stored forex price table."""
    return C.forex_returns(spark, data_dir)


def distinct_price_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with at least one stored price row."""
    return B.distinct_codes(C.stock_returns(spark, data_dir))


PERCENT_RETURNS_SQL = C.with_sql(C.STOCK_RETURNS_SQL, "SELECT * FROM stock_returns")

DAILY_SCOPED_RETURNS_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    """SELECT seq, time, code, day, mid_price, lagged_price,
              (mid_price - lagged_price) / lagged_price * 100 AS percent_change
       FROM (SELECT seq, time, code, CAST(to_timestamp(time / 1000.0) AS DATE) AS day,
                    (bid_price + ask_price) / 2 AS mid_price,
                    lag((bid_price + ask_price) / 2) OVER (
                      PARTITION BY code, CAST(to_timestamp(time / 1000.0) AS DATE)
                      ORDER BY time, seq) AS lagged_price
             FROM stock_quotes)
       WHERE lagged_price IS NOT NULL AND lagged_price <> 0""")

LOG_RETURNS_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    """SELECT seq, time, code, mid_price, lagged_price, ln(mid_price) - ln(lagged_price) AS log_return
       FROM (SELECT seq, time, code, (bid_price + ask_price) / 2 AS mid_price,
                    lag((bid_price + ask_price) / 2) OVER (PARTITION BY code ORDER BY time, seq)
                      AS lagged_price
             FROM stock_quotes)
       WHERE lagged_price > 0 AND mid_price > 0""")

FOREX_RETURNS_SQL = C.with_sql(C.FOREX_RETURNS_SQL, "SELECT * FROM forex_returns")

DISTINCT_PRICE_CODES_SQL = C.with_sql(C.STOCK_RETURNS_SQL,
                                      "SELECT DISTINCT code FROM stock_returns")
