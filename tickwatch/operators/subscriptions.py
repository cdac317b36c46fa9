"""Watch lists and subscription filters, and keyed republishing of quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import decoding as D

# The stock watch list skips the first company of the list and keeps at most this many.
WATCHLIST_OFFSET = 1
WATCHLIST_SIZE = 2499


def stock_watchlist(companies: DataFrame, offset: int = WATCHLIST_OFFSET,
                    size: int = WATCHLIST_SIZE) -> DataFrame:
    """List positions offset+1 .. offset+size in row_no order, with the feed channel name.

    position is 1-based.  The cut is a top-k: the first offset + size rows by row_no are
    taken with a per-partition top-k and merge, and only those are numbered.
    """
    head = companies.select("row_no", "symbol").orderBy("row_no").limit(offset + size)
    w = Window.orderBy("row_no")
    ranked = head.withColumn("position", F.row_number().over(w).cast("bigint"))
    return (ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + size))
            .select("position", "symbol",
                    F.concat(F.col("symbol"), F.lit(D.STOCK_FEED_SUFFIX)).alias("channel")))


def watch_symbols(companies: DataFrame, offset: int = WATCHLIST_OFFSET,
                  size: int = WATCHLIST_SIZE) -> DataFrame:
    return stock_watchlist(companies, offset, size).select(F.col("symbol").alias("code")).distinct()


def forex_pairs(channels: DataFrame) -> DataFrame:
    """Distinct pairs of the channel list, with how often and first where each is listed."""
    pair = D.strip_prefix(F.col("channel"), D.FOREX_CHANNEL_PREFIX)
    return (channels.select(pair.alias("code"), "entry_no")
            .filter(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.count("*").alias("entries"), F.min("entry_no").alias("first_entry")))


def keep_subscribed(quotes: DataFrame, codes: DataFrame) -> DataFrame:
    """Semi-join on code: a code listed twice cannot repeat a quote."""
    return quotes.join((codes.select("code").distinct()), "code", "left_semi")


def keyed_messages(quotes: DataFrame) -> DataFrame:
    """(seq, key = code, value = JSON of time, code, bid_price, ask_price, seq)."""
    value = F.to_json(F.struct("time", "code", "bid_price", "ask_price", "seq"))
    return quotes.select("seq", F.col("code").alias("key"), value.alias("value"))
