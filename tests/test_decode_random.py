"""Stock decoding against a plain-Python statement of the validity rules.

The payloads are made up for the test: randomly mixed well-formed and broken messages.
"""

import datetime as dt
import json
import math
import random

import pytest

from tickwatch.operators import decode

FEED_DDL = "msg_id bigint, msg_partition int, msg_key string, payload string, arrival_ts timestamp"
FIELDS = ["ticker", "quote_time", "bid_price_4d", "ask_price_4d"]


def random_value(rng, field):
    if field == "ticker":
        return rng.choice(["AAA.NB", "BB", "C.NB.NB", "", "d.nb", "Ünï.NB", None, "X^Y.NB", ".NB", 5, True, {"a": 1}])
    if field == "quote_time":
        return rng.choice([1741000000000, "1741000000001", 1.5, "2.0", 17.0, "x", None, True,
                           float("nan"), 10 ** 20])
    return rng.choice([100, "2500", 99.5, "1e3", float("nan"), float("inf"), "NaN", None, "",
                       -5, [1], "12d", "0x1p3"])


def random_payload(rng):
    obj = {}
    for f in FIELDS:
        if rng.random() < 0.9:
            obj[f] = random_value(rng, f)
    if rng.random() < 0.3:
        obj["exch"] = "Q"
    text = json.dumps(obj)
    r = rng.random()
    if r < 0.05:
        text = text[: rng.randrange(1, max(2, len(text)))]
    elif r < 0.08:
        text = text[:-1] + ', }'
    elif r < 0.10:
        text = "[1, 2]"
    elif r < 0.16:
        text += rng.choice([" xyz", "{}", "}", "]", ',{"a": 1}', ',"a": 1', text, " ", "\n"])
    return text


def number(v):
    """Float value of a JSON number or a string holding one, else None."""
    if isinstance(v, bool) or v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except ValueError:
        return None


def expected(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return ("bad_json",)
    if not isinstance(obj, dict):
        return ("bad_json",)
    if any(obj.get(f) is None for f in FIELDS):
        return ("missing_field",)
    ticker, qt = obj["ticker"], obj["quote_time"]
    bid, ask = number(obj["bid_price_4d"]), number(obj["ask_price_4d"])
    t = number(qt)
    ok = (isinstance(ticker, str) and ticker != "" and t is not None and math.isfinite(t)
          and t == math.floor(t) and abs(t) < 9e18
          and bid is not None and math.isfinite(bid) and ask is not None and math.isfinite(ask))
    if not ok:
        return ("bad_value",)
    code = ticker[:-3] if ticker.endswith(".NB") else ticker
    return (None, int(t), code, bid / 10000.0, ask / 10000.0)


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_random_payloads_decode_as_specified(spark, seed):
    rng = random.Random(seed)
    payloads = [random_payload(rng) for _ in range(400)]
    ts = dt.datetime(2025, 3, 3, 15, 0, 0)
    feed = spark.createDataFrame([(i, 0, None, p, ts) for i, p in enumerate(payloads)], FEED_DDL)
    got = {r["msg_id"]: r for r in decode.decode_stock(feed).collect()}
    for i, p in enumerate(payloads):
        want = expected(p)
        row = got[i]
        assert row["reason"] == want[0], (p, row["reason"], want)
        if want[0] is None:
            assert (row["time"], row["code"]) == want[1:3], p
            assert math.isclose(row["bid_price"], want[3]) and math.isclose(row["ask_price"], want[4]), p


FOREX_FIELDS = ["time", "code", "bid_price", "ask_price"]
TIME_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z"


def random_forex_value(rng, field):
    if field == "time":
        return rng.choice(["2025-03-03T14:30:01.123Z", "2025-03-03T14:30:01Z", "2025-03-03T14:30:01.5Z",
                           "2025-02-30T00:00:00Z", "2025-03-03 14:30:01Z", "2025-03-03T14:30:01.1234Z",
                           "2025-03-03T24:00:00Z", "2025-03-03T14:30:01Z\n", 1741000000, None, ""])
    if field == "code":
        return rng.choice(["EUR/USD", "", None, "usd/jpy", 5])
    return rng.choice([1.08123, "1.5", "abc", float("nan"), None, 0, "-2"])


def expected_forex(payload):
    import re

    try:
        obj = json.loads(payload)
    except ValueError:
        return ("bad_json",)
    if not isinstance(obj, dict):
        return ("bad_json",)
    if any(obj.get(f) is None for f in FOREX_FIELDS):
        return ("missing_field",)
    t, code = obj["time"], obj["code"]
    bid, ask = number(obj["bid_price"]), number(obj["ask_price"])
    instant = None
    if isinstance(t, str) and re.fullmatch(TIME_RE, t):
        body = t[:-1]
        whole, _, frac = body.partition(".")
        try:
            base = dt.datetime.strptime(whole, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
            instant = int(base.timestamp() * 1000) + (int(frac.ljust(3, "0")) if frac else 0)
        except ValueError:
            instant = None
    ok = (isinstance(code, str) and code != "" and instant is not None
          and bid is not None and math.isfinite(bid) and ask is not None and math.isfinite(ask))
    if not ok:
        return ("bad_value",)
    return (None, instant, code, bid, ask)


@pytest.mark.parametrize("seed", [11, 12])
def test_random_forex_payloads_decode_as_specified(spark, seed):
    rng = random.Random(seed)
    payloads = []
    for _ in range(300):
        obj = {f: random_forex_value(rng, f) for f in FOREX_FIELDS if rng.random() < 0.92}
        text = json.dumps(obj)
        if rng.random() < 0.06:
            text = text[: rng.randrange(1, max(2, len(text)))]
        payloads.append(text)
    ts = dt.datetime(2025, 3, 3, 15, 0, 0)
    feed = spark.createDataFrame([(i, 0, None, p, ts) for i, p in enumerate(payloads)], FEED_DDL)
    got = {r["msg_id"]: r for r in decode.decode_forex(feed).collect()}
    for i, p in enumerate(payloads):
        want = expected_forex(p)
        row = got[i]
        assert row["reason"] == want[0], (p, row["reason"], want)
        if want[0] is None:
            assert (row["time"], row["code"], row["bid_price"], row["ask_price"]) == want[1:], p


def test_single_quotes_are_not_json(spark):
    payload = "{'ticker': 'A', 'quote_time': 1, 'bid_price_4d': 1, 'ask_price_4d': 1}"
    feed = spark.createDataFrame([(1, 0, None, payload, dt.datetime(2025, 3, 3))], FEED_DDL)
    assert decode.decode_stock(feed).first()["reason"] == "bad_json"
