"""Mid prices, spreads and returns per symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators.sequence import (DEFAULT_BUCKET_MS, previous_in_scope,
                                          previous_in_sequence)

ORDER = ["time", "seq"]

STOCK_PRICE_COLUMNS = ["seq", "time", "code", "bid_price", "ask_price", "mid_price",
                       "bid_ask_spread", "lagged_price", "percent_change"]


def mid_and_spread(quotes: DataFrame) -> DataFrame:
    """Add mid_price and bid_ask_spread; crossed and zero quotes are kept unchanged."""
    return quotes.withColumns({
        "mid_price": P.mid_price(F.col("bid_price"), F.col("ask_price")),
        "bid_ask_spread": P.bid_ask_spread(F.col("bid_price"), F.col("ask_price")),
    })


def with_previous_mid(quotes: DataFrame, scope: Sequence[str] = (),
                      bucket_ms: int = DEFAULT_BUCKET_MS, bounded_scope: bool = False,
                      dedupe: bool = True) -> DataFrame:
    """Add lagged_price: mid of the previous quote of the same code (and scope columns).

    Quotes are ordered by (time, seq).  ``quotes`` may still hold re-landed copies of a
    message; with ``dedupe`` they are collapsed inside the same shuffle.  When the scope
    already bounds a group (``bounded_scope``, e.g. a 10-second batch) a plain window is
    used; otherwise the series is cut into ``bucket_ms`` slices (skew-safe).
    """
    keys, prices = ["code", *scope], ["bid_price", "ask_price"]
    dedupe_on = ["seq"] if dedupe else None
    # Only prices as sent are shuffled.  Every report on returns needs the same ones, so a
    # query that uses returns more than once decodes and shuffles the feed once.
    if bounded_scope:
        out = previous_in_scope(quotes, keys, ORDER, prices, prefix="lag_", dedupe_on=dedupe_on)
    else:
        out = previous_in_sequence(quotes, keys, ORDER, prices,
                                   TC.bucket_of(F.col("time"), bucket_ms), prefix="lag_",
                                   dedupe_on=dedupe_on, whole_feed=True)
    lagged = P.mid_price(F.col("lag_bid_price"), F.col("lag_ask_price"))
    return mid_and_spread(out.withColumn("lagged_price", lagged).drop("lag_bid_price", "lag_ask_price"))


def percent_returns(quotes: DataFrame, scope: Sequence[str] = (),
                    bucket_ms: int = DEFAULT_BUCKET_MS, bounded_scope: bool = False,
                    dedupe: bool = True) -> DataFrame:
    """Stored stock price rows: one per quote whose previous quote has a nonzero mid.

    percent_change = (mid - lagged) / lagged * 100.  A zero-mid quote still gets a row
    (-100) when its predecessor is nonzero, and makes its successor unscorable.
    """
    lagged = with_previous_mid(quotes, scope, bucket_ms, bounded_scope, dedupe)
    return (lagged
            .withColumn("percent_change",
                        P.percent_change(F.col("mid_price"), F.col("lagged_price")))
            .filter(F.col("percent_change").isNotNull()))


def log_returns(quotes: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """ln(mid) - ln(previous mid) where both are positive; others still serve as previous."""
    lagged = with_previous_mid(quotes, (), bucket_ms)
    return (lagged
            .withColumn("log_return", P.log_return(F.col("mid_price"), F.col("lagged_price")))
            .filter(F.col("log_return").isNotNull())
            .select("seq", "time", "code", "mid_price", "lagged_price", "log_return"))


def forex_prices(quotes: DataFrame, processing_time: Column | None = None,
                 scope: Sequence[str] = (), bucket_ms: int = DEFAULT_BUCKET_MS,
                 bounded_scope: bool = False) -> DataFrame:
    """Stored forex price rows, with the processing time of the run."""
    rets = percent_returns(quotes, scope, bucket_ms, bounded_scope)
    pt = processing_time if processing_time is not None else F.current_timestamp()
    return rets.select("seq", pt.alias("processing_time"), "time", "code", "bid_price",
                       "ask_price", "mid_price", "bid_ask_spread",
                       F.col("lagged_price").alias("lagged_mid_price"), "percent_change")


def stock_prices(returns: DataFrame) -> DataFrame:
    return returns.select(*STOCK_PRICE_COLUMNS)
