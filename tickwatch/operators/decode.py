"""Decode raw feed messages into typed quotes, and split off the messages that fail.

``decode_stock`` / ``decode_forex`` keep one output row per input row (re-landed copies
included) with either typed values or a reject reason, so that callers choose where the
de-duplication on ``msg_id`` happens: the quote operators fold it into the shuffle they
need anyway (see ``operators.sequence``), the reject report de-duplicates on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.functions import decoding as D
from tickwatch.sources import schemas

QUOTE_COLUMNS = ["seq", "time", "code", "bid_price", "ask_price"]


def _typed(feed: DataFrame, schema: StructType, fields: Callable[[Column], list[Column]]) -> DataFrame:
    """Feed rows with struct ``v``: the typed ``fields`` of the payload, and ``is_object``.

    Parsing and typing are each done once per message.  What comes out is as narrow as the
    quote, so Spark's estimate of a feed's size, by which it chooses joins, stays in proportion.
    """
    both = D.parsed_once(D.parse_payload(F.col("payload"), schema))
    parsed = feed.select("msg_id", "arrival_ts", "payload", both.alias("both"))
    is_object = D.is_json_object(F.col("both"), F.col("payload")).alias("is_object")
    values = F.struct(is_object, *fields(F.get("both", F.lit(0))))
    return parsed.select("msg_id", "arrival_ts", "payload", D.parsed_once(values).alias("v"))


def decode_stock(feed: DataFrame) -> DataFrame:
    """Typed stock quote or reject reason for every feed row.

    Valid: payload is a JSON object; ticker, quote_time, bid_price_4d, ask_price_4d are
    present and non-null; ticker non-empty; quote_time integral; prices finite numbers.
    code is the ticker with one trailing '.NB' removed; prices are scaled from 1/10,000.
    """
    typed = _typed(feed, schemas.STOCK_PAYLOAD, lambda j: [
        D.string_value(j["ticker"]).alias("ticker"), D.number(j["quote_time"]).alias("time"),
        j["quote_time"].try_cast("bigint").alias("exact_time"),
        D.number(j["bid_price_4d"]).alias("bid"), D.number(j["ask_price_4d"]).alias("ask"),
        (D.present_value(j["ticker"]) & j["quote_time"].isNotNull() & j["bid_price_4d"].isNotNull()
         & j["ask_price_4d"].isNotNull()).alias("present")])
    bid, ask = D.finite(F.col("v.bid")), D.finite(F.col("v.ask"))
    # A time such as 1.7e12 is read as a double; digits alone are exact beyond its precision.
    time = F.when(F.col("v.time").isNotNull(), F.coalesce(F.col("v.exact_time"), D.integral(F.col("v.time"))))
    values_ok = (F.coalesce(F.length("v.ticker") > 0, F.lit(False)) & time.isNotNull()
                 & bid.isNotNull() & ask.isNotNull())
    return typed.select(
        "msg_id", "arrival_ts", "payload",
        F.col("msg_id").alias("seq"),
        time.alias("time"),
        D.strip_feed_suffix(F.col("v.ticker")).alias("code"),
        (bid / D.PRICE_4D_SCALE).alias("bid_price"),
        (ask / D.PRICE_4D_SCALE).alias("ask_price"),
        D.reason(F.col("v.is_object"), F.col("v.present"), values_ok).alias("reason"),
    )


def decode_forex(feed: DataFrame) -> DataFrame:
    """Typed currency quote or reject reason for every feed row.

    Valid: payload is a JSON object; time, code, bid_price, ask_price present and non-null;
    code non-empty; prices finite numbers; time ``YYYY-MM-DDTHH:MM:SS[.f{1,3}]Z`` naming a
    real UTC instant, converted to epoch milliseconds.
    """
    def fields(j: Column) -> list[Column]:
        instant = F.when(j["time"].rlike(D.FOREX_TIME_PATTERN), j["time"].try_cast("timestamp"))
        return [F.unix_millis(instant).alias("time"), D.string_value(j["code"]).alias("code"),
                D.number(j["bid_price"]).alias("bid"), D.number(j["ask_price"]).alias("ask"),
                (j["time"].isNotNull() & D.present_value(j["code"]) & j["bid_price"].isNotNull()
                 & j["ask_price"].isNotNull()).alias("present")]

    typed = _typed(feed, schemas.FOREX_PAYLOAD, fields)
    bid, ask = D.finite(F.col("v.bid")), D.finite(F.col("v.ask"))
    values_ok = (F.coalesce(F.length("v.code") > 0, F.lit(False)) & F.col("v.time").isNotNull()
                 & bid.isNotNull() & ask.isNotNull())
    return typed.select(
        "msg_id", "arrival_ts", "payload",
        F.col("msg_id").alias("seq"),
        F.col("v.time").alias("time"),
        F.col("v.code").alias("code"),
        bid.alias("bid_price"),
        ask.alias("ask_price"),
        D.reason(F.col("v.is_object"), F.col("v.present"), values_ok).alias("reason"),
    )


def valid_rows(decoded: DataFrame, *extra: str) -> DataFrame:
    """Valid quotes, not yet de-duplicated (re-landed copies are still present)."""
    return decoded.filter(F.col("reason").isNull()).select(*QUOTE_COLUMNS, *extra)


def distinct_quotes(decoded: DataFrame, *extra: str) -> DataFrame:
    """One row per valid message (``seq`` = msg_id)."""
    return valid_rows(decoded, *extra).dropDuplicates(["seq"])


def rejects(decoded: DataFrame, feed_name: str, *extra: str) -> DataFrame:
    """One row per distinct invalid message, with the first failing check as reason."""
    return (decoded.filter(F.col("reason").isNotNull())
            .select(F.lit(feed_name).alias("feed"), "msg_id", "reason", "payload", *extra)
            .dropDuplicates(["msg_id"]))
