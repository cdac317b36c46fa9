"""Subscription queries: watch lists, subscribed quotes and keyed republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.operators import decode as DEC
from tickwatch.operators import silences as SIL
from tickwatch.operators import subscriptions as SUB
from tickwatch.plans import common as C
from tickwatch.session import run_dir
from tickwatch.sources import storage, tables


def stock_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock subscription list by position: skip the first company, keep 2,499."""
    return SUB.stock_watchlist(tables.companies(spark, data_dir))


def subscribed_stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stock quotes of watch-list symbols."""
    return SUB.keep_subscribed(C.stock_quotes(spark, data_dir),
                               SUB.watch_symbols(tables.companies(spark, data_dir)))


def forex_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct currency pairs of the channel list, noting repeated entries."""
    return SUB.forex_pairs(tables.channels(spark, data_dir))


def subscribed_forex_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid currency quotes of subscribed pairs; a pair listed twice does not repeat."""
    return SUB.keep_subscribed(C.forex_quotes(spark, data_dir),
                               SUB.forex_pairs(tables.channels(spark, data_dir)))


def watchlist_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence of each watched stock in every trading session, when no alert was possible.

    Sessions are stored once, a row per symbol and day, so that the feed is decoded only once.
    """
    path = f"{run_dir(spark, 'watchlist_silences')}/sessions"
    SIL.quoted_sessions(DEC.valid_rows(C.decoded_stock(spark, data_dir))).write.parquet(path)
    return SIL.session_silences(spark.read.parquet(path), SUB.watch_symbols(tables.companies(spark, data_dir)))


KEYED_SCHEMA = "seq bigint, key string, value string"


def keyed_quote_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watch-list stock quotes as (key = symbol, value = JSON) messages.

    The messages are written to a folder keyed by symbol (see ``storage.publish_keyed``)
    and returned as read back from it.  ``out_dir`` must not hold such a folder yet.
    """
    target = f"{out_dir or run_dir(spark, 'keyed_quote_publish')}/stock_topic"
    storage.publish_keyed(SUB.keyed_messages(subscribed_stock_quotes(spark, data_dir)), target)
    return spark.read.schema(KEYED_SCHEMA).json(target)


_WATCH = """(SELECT symbol FROM (SELECT symbol FROM nasdaq_companies ORDER BY row_no
                                  LIMIT 2499 OFFSET 1))"""

STOCK_WATCHLIST_SQL = """
SELECT position, symbol, symbol || '.NB' AS channel FROM (
  SELECT row_number() OVER (ORDER BY row_no) AS position, symbol FROM nasdaq_companies)
WHERE position BETWEEN 2 AND 2500
"""

SUBSCRIBED_STOCK_QUOTES_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    f"""SELECT seq, time, code, bid_price, ask_price FROM stock_quotes
        WHERE code IN {_WATCH}""")

FOREX_SUBSCRIPTIONS_SQL = """
SELECT substr(channel, 10) AS code, count(*) AS entries, min(entry_no) AS first_entry
FROM forex_channels WHERE starts_with(channel, 'fxq:pair:') GROUP BY 1
"""

SUBSCRIBED_FOREX_QUOTES_SQL = C.with_sql(
    C.FOREX_DECODED_SQL,
    """SELECT seq, time, code, bid_price, ask_price FROM forex_quotes
       WHERE code IN (SELECT substr(channel, 10) FROM forex_channels
                      WHERE starts_with(channel, 'fxq:pair:'))""")

WATCHLIST_SILENCES_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    f""", local_quotes AS (
         SELECT code, time, timezone('America/New_York', make_timestamptz(time * 1000)) AS wall FROM stock_quotes),
       during AS (SELECT code, time, CAST(wall AS DATE) AS day FROM local_quotes
                  WHERE CAST(wall AS TIME) >= TIME '09:30:00' AND CAST(wall AS TIME) < TIME '16:00:00'),
       calendar AS (
         SELECT symbol, day, epoch_ms(timezone('America/New_York', day + INTERVAL 570 MINUTE)) AS opens
         FROM (SELECT DISTINCT symbol FROM {_WATCH}) CROSS JOIN (SELECT DISTINCT day FROM during)),
       cuts AS (SELECT symbol, day, opens AS moment FROM calendar
                UNION ALL SELECT symbol, day, opens + 23400000 FROM calendar
                UNION ALL SELECT symbol, day, time FROM calendar JOIN during USING (day) WHERE symbol = code),
       stretches AS (SELECT symbol, day, moment, lead(moment) OVER (PARTITION BY symbol, day ORDER BY moment) - moment AS ms FROM cuts)
       SELECT symbol, day, count(*) - 2 AS quotes, arg_max(moment, (ms, -moment)) FILTER (WHERE ms IS NOT NULL) AS silence_start,
              max(ms) AS silence_ms
       FROM stretches GROUP BY symbol, day""")
