"""Longest stretch without a quote, per symbol and trading session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import timecols as TC
from tickwatch.operators.sequence import DEFAULT_BUCKET_MS, previous_in_sequence

# Regular session of the exchange in local minutes of the day: 09:30 to 16:00.
OPEN_MINUTE, CLOSE_MINUTE = 570, 960


def _at_minute(day: Column, minute: int, tz: str) -> Column:
    """Epoch ms of a local minute of ``day``."""
    wall = F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + minute * 60)
    return F.unix_millis(F.to_utc_timestamp(wall, tz))


def _stretch(start: Column, end: Column) -> Column:
    """A silence that compares by length; of equally long ones the earlier is greater."""
    return F.when(start.isNotNull(), F.struct((end - start).alias("ms"), (-start).alias("before")))


def quoted_sessions(quotes: DataFrame, tz: str = TC.MARKET_TZ, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per code and local date with quotes in the session: their number, first and last time,
    and the longest silence between two of them.

    ``quotes`` has seq, time and code; copies of a message count once.  A busy symbol is cut
    into time slices, so no task holds all of its quotes.
    """
    wall = F.unix_seconds(F.from_utc_timestamp(F.timestamp_millis("time"), tz))
    minute = F.floor(F.pmod(wall, F.lit(86400)) / 60)
    during = (quotes.where(F.abs("time") <= TC.MAX_DATED_MS)
              .where((minute >= OPEN_MINUTE) & (minute < CLOSE_MINUTE)).select("seq", "time", "code"))
    series = previous_in_sequence(during.withColumn("day", TC.local_date(F.col("time"), tz)), ["code", "day"],
                                  ["time", "seq"], ["time"], TC.bucket_of(F.col("time"), bucket_ms), dedupe_on=["seq"])
    return series.groupBy("code", "day").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("time").alias("first"), F.max("time").alias("last"),
        F.max(_stretch(F.col("prev_time"), F.col("time"))).alias("longest"))


def session_silences(sessions: DataFrame, symbols: DataFrame, tz: str = TC.MARKET_TZ) -> DataFrame:
    """The longest silence of every symbol on every trading day, also without any quote.

    ``sessions`` are ``quoted_sessions`` of all codes, ``symbols`` distinct codes.  A trading day
    has a quote of any code.  Both lists are small, whatever the number of quotes.
    """
    day = F.col("day")
    days = sessions.select("day").distinct().select(
        "day", _at_minute(day, OPEN_MINUTE, tz).alias("opens"), _at_minute(day, CLOSE_MINUTE, tz).alias("closes"))
    calendar = symbols.select("code").crossJoin(days)
    opens, closes = F.col("opens"), F.col("closes")
    longest = F.greatest(_stretch(opens, F.coalesce("first", closes)), F.col("longest"), _stretch(F.col("last"), closes))
    return (calendar.join(sessions, ["code", "day"], "left").withColumn("silence", longest)
            .select(F.col("code").alias("symbol"), "day", F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
                    (-F.col("silence.before")).alias("silence_start"), F.col("silence.ms").alias("silence_ms")))
