"""Five-minute price bars, moves that belong to one company alone, and instruments that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import bars as BAR
from tickwatch.operators import co_movement as CO
from tickwatch.operators import decode as DEC
from tickwatch.plans import common as C


def price_bars(spark: SparkSession, data_dir: str, width_ms: int = BAR.BAR_MS) -> DataFrame:
    """Open, high, low and close mid prices of each symbol, by five minutes of quote time."""
    return BAR.price_bars(DEC.valid_rows(C.decoded_stock(spark, data_dir)), width_ms)


def idiosyncratic_moves(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Bars in which a symbol moved abnormally against the rest of the market."""
    return BAR.outside_market(BAR.market_moves(price_bars(spark, data_dir)), k)


def co_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the five-minute changes of every two stocks or currency pairs go together."""
    stocks = price_bars(spark, data_dir).withColumn("feed", F.lit("stock"))
    pairs = BAR.price_bars(DEC.valid_rows(C.decoded_forex(spark, data_dir))).withColumn("feed", F.lit("forex"))
    return CO.co_movement(CO.bar_changes(stocks.unionByName(pairs)))


BARS_SQL = f"""
bars AS (
  SELECT code, time // {BAR.BAR_MS} * {BAR.BAR_MS} AS bar_start,
         arg_min(mid, (time, seq)) AS open, max(mid) AS high, min(mid) AS low,
         arg_max(mid, (time, seq)) AS close, count(*) AS quotes
  FROM (SELECT *, (bid_price + ask_price) / 2 AS mid FROM stock_quotes) WHERE mid > 0 GROUP BY ALL)
"""

PRICE_BARS_SQL = C.with_sql(C.STOCK_DECODED_SQL + "," + BARS_SQL, "SELECT * FROM bars")

IDIOSYNCRATIC_MOVES_SQL = C.with_sql(
    C.STOCK_DECODED_SQL + "," + BARS_SQL,
    """, changes AS (
         SELECT code, bar_start, (close - old) / old * 100 AS percent_change
         FROM (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY bar_start) AS old FROM bars) WHERE old IS NOT NULL),
       excess AS (
         SELECT *, median(percent_change) OVER (PARTITION BY bar_start) AS market_change,
                percent_change - median(percent_change) OVER (PARTITION BY bar_start) AS excess_change FROM changes),
       fits AS (SELECT code, avg(excess_change) AS mean, stddev_samp(excess_change) AS stdev
                FROM excess GROUP BY code HAVING count(*) >= 30)
       SELECT code, bar_start, percent_change, market_change, excess_change,
              abs(excess_change) / nullif(stdev, 0) AS num_of_std_away
       FROM excess JOIN fits USING (code)
       WHERE excess_change < mean - 3 * stdev OR excess_change > mean + 3 * stdev""")

CO_MOVEMENT_SQL = C.with_sql(
    C.STOCK_DECODED_SQL + "," + C.FOREX_DECODED_SQL,
    f""", quotes AS (
         SELECT 'stock' AS feed, code, time, seq, (bid_price + ask_price) / 2 AS mid FROM stock_quotes
         UNION ALL SELECT 'forex', code, time, seq, (bid_price + ask_price) / 2 FROM forex_quotes),
       bars AS (
         SELECT feed, code, time // {BAR.BAR_MS} AS bar, arg_max(mid, (time, seq)) AS close
         FROM quotes WHERE mid > 0 GROUP BY ALL),
       changes AS (
         SELECT b.feed, b.code, b.bar, (b.close - o.close) / o.close * 100 AS change
         FROM bars b JOIN bars o ON o.feed = b.feed AND o.code = b.code AND o.bar = b.bar - 1)
       SELECT a.feed AS feed_a, a.code AS code_a, b.feed AS feed_b, b.code AS code_b, count(*) AS bars,
              CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
                   THEN corr(a.change, b.change) END AS correlation
       FROM changes a JOIN changes b ON a.bar = b.bar AND (a.feed, a.code) < (b.feed, b.code)
       GROUP BY ALL HAVING count(*) >= 30""")
