"""Stored tables: reruns, restarts and atomic publication; stream equals batch."""

import os
import tempfile

from pyspark.sql import functions as F

from oracle import data_dir
from tickwatch.operators import decode, returns
from tickwatch.plans import common, streams
from tickwatch.sources import schemas, storage, tables
from tickwatch.streaming import feeds as stream_feeds


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_prices_equal_batch_scoped_returns_and_restart_repeats_nothing(spark):
    out = tempfile.mkdtemp(prefix="stream-")
    folder = data_dir("sf0.01")
    first = rows(streams.stock_stream_prices(spark, folder, out), "seq", "lagged_price")
    again = rows(streams.stock_stream_prices(spark, folder, out), "seq", "lagged_price")
    assert first == again and len(first) > 0
    valid = decode.valid_rows(common.decoded_stock(spark, folder), "arrival_ts").withColumn(
        "batch_start", stream_feeds.arrival_bucket(F.col("arrival_ts")))
    batch = returns.percent_returns(valid, scope=["batch_start"], bounded_scope=True)
    assert first == rows(batch, "seq", "lagged_price")
    whole = {r[0]: r[1] for r in rows(common.stock_returns(spark, folder), "seq", "lagged_price")}
    assert all(whole.get(seq) is not None for seq, _ in first)


def test_the_version_published_last_is_current(spark, tmp_path):
    for n in range(6):
        storage.publish_version(spark, str(tmp_path), spark.range(n, n + 1), "same")
        assert storage.read_current(spark, str(tmp_path)).first()[0] == n
