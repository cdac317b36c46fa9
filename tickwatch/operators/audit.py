"""Feed audits: replays, producer re-sends, late arrivals, liquidity, unlisted symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LATE_AFTER_MS = 60_000


def replayed_messages(feed: DataFrame, feed_name: str) -> DataFrame:
    """msg_ids landed in more than one row, with the number of copies."""
    return (feed.groupBy("msg_id").agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(feed_name).alias("feed"), "msg_id", "copies"))


def duplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes (code, time, bid, ask) sent under two or more distinct message ids."""
    return (quotes.groupBy("code", "time", "bid_price", "ask_price")
            .agg(F.countDistinct("seq").alias("messages"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .filter(F.col("messages") >= 2))


def late_arrivals(quotes: DataFrame, feed_name: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per code: quotes, those arriving more than ``late_after_ms`` after quote time, worst delay.

    ``quotes`` are distinct valid quotes carrying arrival_ts.
    """
    delay = F.unix_millis(F.col("arrival_ts")) - F.col("time")
    return (quotes.withColumn("delay", delay)
            .groupBy("code")
            .agg(F.count("*").alias("quotes"),
                 F.count(F.when(F.col("delay") > late_after_ms, 1)).alias("late"),
                 F.max("delay").alias("max_delay_ms"))
            .select(F.lit(feed_name).alias("feed"), "code", "quotes", "late", "max_delay_ms"))


def spread_profile(quotes_with_spread: DataFrame) -> DataFrame:
    """Per code: quotes, average and smallest spread, crossed quotes, relative spread."""
    rel = F.when(F.col("mid_price") > 0, F.col("bid_ask_spread") / F.col("mid_price"))
    return (quotes_with_spread.groupBy("code")
            .agg(F.count("*").alias("quotes"), F.avg("bid_ask_spread").alias("avg_spread"),
                 F.min("bid_ask_spread").alias("min_spread"),
                 F.count(F.when(F.col("bid_ask_spread") < 0, 1)).alias("crossed"),
                 F.avg(rel).alias("avg_relative_spread")))


def unlisted_symbols(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Quoted codes missing from the company list, with count and time range.

    Quotes are first reduced per code (partial aggregate), then anti-joined to the list.
    """
    per_code = (quotes.groupBy("code")
                .agg(F.count("*").alias("quotes"), F.min("time").alias("first_time"),
                     F.max("time").alias("last_time")))
    listed = (companies.select(F.col("symbol").alias("code")).distinct())
    return per_code.join(listed, "code", "left_anti")
