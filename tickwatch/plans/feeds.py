"""Queries over the raw feeds: decoding, quarantine and feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.operators import audit as AUD
from tickwatch.operators import decode as DEC
from tickwatch.operators import returns as R
from tickwatch.plans import common as C
from tickwatch.session import run_dir
from tickwatch.sources import schemas, storage, tables


def decode_stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stock quotes, one per valid message: seq, time, code, bid_price, ask_price."""
    return C.stock_quotes(spark, data_dir)


def decode_forex_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed currency quotes, one per valid message, time in epoch milliseconds."""
    return C.forex_quotes(spark, data_dir)


def rejected_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every message of either feed that cannot be decoded, with the failing check.

    The rejects are written to a quarantine table by feed (a rerun replaces each feed's
    part) and returned as read back from it.
    """
    path = f"{out_dir or run_dir(spark, 'rejected_messages')}/quarantine"
    for feed, decoded in (("stock", C.decoded_stock), ("forex", C.decoded_forex)):
        storage.replace_part(DEC.rejects(decoded(spark, data_dir), feed), path, "feed", feed)
    return storage.read_parts(spark, path, schemas.REJECTS).select(*schemas.REJECTS.fieldNames())


def mid_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stock quotes with mid price and bid-ask spread (crossed quotes kept)."""
    return R.mid_and_spread(C.stock_quotes(spark, data_dir))


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids landed more than once (consumer restarts), per feed."""
    return (AUD.replayed_messages(tables.stock_feed(spark, data_dir), "stock")
            .unionByName(AUD.replayed_messages(tables.forex_feed(spark, data_dir), "forex")))


def duplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical stock quotes sent under several message ids (producer re-sends)."""
    return AUD.duplicate_quotes(DEC.valid_rows(C.decoded_stock(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and code: quotes arriving more than a minute after quote time."""
    stock = C.stock_quotes(spark, data_dir, "arrival_ts")
    forex = C.forex_quotes(spark, data_dir, "arrival_ts")
    return (AUD.late_arrivals(stock, "stock")
            .unionByName(AUD.late_arrivals(forex, "forex")))


def spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol liquidity summary of valid stock quotes."""
    return AUD.spread_profile(R.mid_and_spread(C.stock_quotes(spark, data_dir)))


def unlisted_symbol_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted stock codes missing from the company list."""
    return AUD.unlisted_symbols(C.stock_quotes(spark, data_dir),
                                tables.companies(spark, data_dir))


DECODE_STOCK_QUOTES_SQL = C.with_sql(
    C.STOCK_DECODED_SQL, "SELECT seq, time, code, bid_price, ask_price FROM stock_quotes")

DECODE_FOREX_QUOTES_SQL = C.with_sql(
    C.FOREX_DECODED_SQL, "SELECT seq, time, code, bid_price, ask_price FROM forex_quotes")

REJECTED_MESSAGES_SQL = C.with_sql(
    C.STOCK_DECODED_SQL + "," + C.FOREX_DECODED_SQL,
    """SELECT 'stock' AS feed, msg_id, reason, payload FROM stock_decoded WHERE reason IS NOT NULL
       UNION ALL
       SELECT 'forex' AS feed, msg_id, reason, payload FROM forex_decoded WHERE reason IS NOT NULL""")

MID_AND_SPREAD_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    """SELECT seq, time, code, bid_price, ask_price, (bid_price + ask_price) / 2 AS mid_price,
              ask_price - bid_price AS bid_ask_spread FROM stock_quotes""")

REPLAYED_MESSAGES_SQL = """
SELECT 'stock' AS feed, msg_id, count(*) AS copies FROM stock_feed GROUP BY msg_id HAVING count(*) > 1
UNION ALL
SELECT 'forex' AS feed, msg_id, count(*) AS copies FROM forex_feed GROUP BY msg_id HAVING count(*) > 1
"""

DUPLICATE_QUOTES_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    """SELECT code, time, bid_price, ask_price, count(DISTINCT seq) AS messages,
              min(seq) AS first_seq, max(seq) AS last_seq
       FROM stock_quotes GROUP BY code, time, bid_price, ask_price
       HAVING count(DISTINCT seq) >= 2""")

LATE_ARRIVALS_SQL = C.with_sql(
    C.STOCK_DECODED_SQL + "," + C.FOREX_DECODED_SQL,
    """SELECT feed, code, count(*) AS quotes, count(*) FILTER (WHERE delay > 60000) AS late,
              max(delay) AS max_delay_ms
       FROM (SELECT 'stock' AS feed, code, (epoch_us(arrival_ts) // 1000) - time AS delay FROM stock_quotes
             UNION ALL
             SELECT 'forex' AS feed, code, (epoch_us(arrival_ts) // 1000) - time AS delay FROM forex_quotes)
       GROUP BY feed, code""")

SPREAD_PROFILE_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    """SELECT code, count(*) AS quotes, avg(ask_price - bid_price) AS avg_spread,
              min(ask_price - bid_price) AS min_spread,
              count(*) FILTER (WHERE ask_price - bid_price < 0) AS crossed,
              avg(CASE WHEN (bid_price + ask_price) / 2 > 0
                       THEN (ask_price - bid_price) / ((bid_price + ask_price) / 2) END)
                AS avg_relative_spread
       FROM stock_quotes GROUP BY code""")

UNLISTED_SYMBOL_QUOTES_SQL = C.with_sql(
    C.STOCK_DECODED_SQL,
    """SELECT code, count(*) AS quotes, min(time) AS first_time, max(time) AS last_time
       FROM stock_quotes q
       WHERE NOT EXISTS (SELECT 1 FROM nasdaq_companies c WHERE c.symbol = q.code)
       GROUP BY code""")
