"""Laws: order and partitioning independence, price scaling, refit between stream batches.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tickwatch.operators import returns
from tickwatch.streaming import feeds as stream_feeds

QUOTES_DDL = "seq bigint, time bigint, code string, bid_price double, ask_price double"


def random_quotes(seed, n=600):
    rng = random.Random(seed)
    rows, price = [], {c: 100.0 for c in "ABC"}
    for seq in range(n):
        code = rng.choice("AAAB C")
        code = "C" if code == " " else code
        price[code] *= 1 + rng.gauss(0, 0.01)
        t = rng.randrange(0, 3_000_000)
        bid = round(price[code], 4)
        rows.append((seq, t, code, bid, round(bid + rng.choice([0.0, 0.01, 0.02]), 4)))
    rows.append((n, 5, "A", 0.0, 0.0))
    rows.append((n + 1, 5, "A", 1.0, 1.0))
    return rows


def as_map(df):
    return {r["seq"]: (r["lagged_price"], r["percent_change"]) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_returns_ignore_order_partitioning_and_copies(spark, seed):
    rows = random_quotes(seed)
    base = as_map(returns.percent_returns(spark.createDataFrame(rows, QUOTES_DDL), bucket_ms=100_000))
    shuffled = rows[:] + rows[:50]
    random.Random(seed).shuffle(shuffled)
    for parts in (1, 7):
        df = spark.createDataFrame(shuffled, QUOTES_DDL).repartition(parts)
        assert as_map(returns.percent_returns(df, bucket_ms=100_000)) == base
    assert as_map(returns.percent_returns(spark.createDataFrame(rows, QUOTES_DDL),
                                          bucket_ms=7_000)) == base


def test_scaling_prices_keeps_percent_change(spark):
    rows = [r for r in random_quotes(3) if r[3] > 0]
    scaled = [(s, t, c, b * 8.0, a * 8.0) for s, t, c, b, a in rows]
    one = as_map(returns.percent_returns(spark.createDataFrame(rows, QUOTES_DDL)))
    two = as_map(returns.percent_returns(spark.createDataFrame(scaled, QUOTES_DDL)))
    assert one.keys() == two.keys()
    for k in one:
        assert two[k][1] == pytest.approx(one[k][1], rel=1e-9, abs=1e-12)


FEED_DDL = "msg_id bigint, msg_partition int, msg_key string, payload string, arrival_ts timestamp"
SNAP_DDL = "fit_time bigint, code string, mean double, stdev double"


def messages(first_id, quotes, arrival):
    out = []
    for i, (t, bid, ask) in enumerate(quotes):
        p = json.dumps({"ticker": "A.NB", "quote_time": t, "bid_price_4d": bid,
                        "ask_price_4d": ask})
        out.append((first_id + i, 0, "A.NB", p, arrival))
    return out


def test_refit_between_batches_applies_without_restart(spark, tmp_path):
    data = tmp_path / "data"
    feed, snaps = str(data / "stock_feed.parquet"), str(data / "stock_distributions.parquet")
    t0 = dt.datetime(2025, 3, 3, 15, 0, 0)
    t1 = dt.datetime(2025, 3, 3, 16, 0, 0)
    wide = [(int(t0.timestamp()) - 3600, "A", 0.0, 100.0)]
    spark.createDataFrame(wide, SNAP_DDL).write.mode("append").parquet(snaps)
    spark.createDataFrame(messages(1, [(1, 1000000, 1000000), (2, 1100000, 1100000)], t0),
                          FEED_DDL).coalesce(1).write.mode("append").parquet(feed)
    job = stream_feeds.FeedJob("stock", str(data), str(tmp_path / "out"))
    job.start(spark, available_now=True).awaitTermination()
    assert stream_feeds.stored(spark, job.anomalies_path, stream_feeds.schemas.ANOMALIES).count() == 0

    # A refit lands a narrow baseline; the next batch must be judged against it.
    narrow = [(int(t0.timestamp()) + 60, "A", 0.0, 0.1)]
    spark.createDataFrame(narrow, SNAP_DDL).write.mode("append").parquet(snaps)
    spark.createDataFrame(messages(3, [(3, 1000000, 1000000), (4, 1100000, 1100000)], t1),
                          FEED_DDL).coalesce(1).write.mode("append").parquet(feed)
    job.start(spark, available_now=True).awaitTermination()
    got = stream_feeds.stored(spark, job.anomalies_path, stream_feeds.schemas.ANOMALIES)
    assert [(r["seq"], r["num_of_std_away"]) for r in got.collect()] == [(4, pytest.approx(100.0))]
    prices = stream_feeds.stored(spark, job.prices_path, stream_feeds.schemas.STOCK_PRICES)
    assert sorted(r["seq"] for r in prices.collect()) == [2, 4]
    assert prices.filter(F.col("seq") == 4).first()["percent_change"] == pytest.approx(10.0)
