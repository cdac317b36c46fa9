"""Daily price loads against full recomputation.  All messages here are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from oracle import compare
from tickwatch.jobs import incremental
from tickwatch.plans import common
from tickwatch.sources import schemas, storage

MONDAY = dt.datetime(2025, 3, 3, 12)
DAY_MS = 86_400_000


def made_up_messages(seed, forex):
    """Three days of quotes of two symbols; a third of them land one or two days late."""
    draw, rows = random.Random(seed), []
    for seq in range(160):
        day = draw.randrange(3)
        # Few distinct times and prices, so that ties, equal prices and zero prices occur.
        time = 1_741_000_000_000 + day * DAY_MS + draw.randrange(12) * 400_000
        price = draw.choice([0, 100, 100, 110, 120])
        late = draw.choice([0, 0, draw.randrange(1, 3)])
        arrival = MONDAY + dt.timedelta(days=day + late, seconds=seq)
        code = draw.choice(["A", "A", "B"])
        if forex:
            text = dt.datetime.fromtimestamp(time / 1000, dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
            payload = {"time": text, "code": code, "bid_price": price, "ask_price": price}
        else:
            payload = {"ticker": code, "quote_time": time, "bid_price_4d": price, "ask_price_4d": price}
        rows.append((seq, 0, code, json.dumps(payload) if draw.random() < 0.95 else "{", arrival))
    return rows + rows[::9]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feeds"))
    for feed in ("stock", "forex"):
        rows = made_up_messages(1, feed == "forex")
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.parquet(f"{path}/{feed}_feed.parquet/part")
    return path


@pytest.fixture(scope="module")
def tables(folder, spark):
    """The same feeds as one file each, which the reference SQL and the job can both read."""
    import glob
    import os
    import shutil

    path = f"{folder}/single"
    os.makedirs(path)
    for feed in ("stock", "forex"):
        shutil.copy(glob.glob(f"{folder}/{feed}_feed.parquet/part/*.parquet")[0], f"{path}/{feed}_feed.parquet")
    for name in ("nasdaq_companies", "stock_distributions", "forex_channels"):
        shutil.copy(f"{path}/stock_feed.parquet", f"{path}/{name}.parquet")
    return path


def contents(df):
    return sorted(map(str, df.collect()))


def test_log_equals_recomputing_each_day(spark, tables, tmp_path, monkeypatch):
    out = str(tmp_path)
    log = incremental.incremental_prices_job(spark, tables, out)
    ok, message = compare(log, incremental.INCREMENTAL_PRICES_JOB_SQL, tables, ["feed", "run_day", "seq"])
    assert ok, message
    assert {r.change for r in log.select("change").distinct().collect()} == {"insert", "update", "delete"}
    for feed, returns in (("stock", common.stock_returns), ("forex", common.forex_returns)):
        whole = returns(spark, tables).withColumnRenamed("lagged_mid_price", "lagged_price")
        stored = incremental.stored_prices(spark, out, feed)
        assert contents(stored) == contents(whole.select(*stored.columns))
    quarantine = storage.read_parts(spark, f"{out}/{incremental.QUARANTINE}", "feed string, msg_id long, run_day date")
    assert quarantine.count() == quarantine.select("feed", "msg_id").distinct().count() > 0

    before = contents(log)
    incremental.load_day(spark, tables, out, incremental.arrival_days(spark, tables)[-1])
    assert contents(incremental.incremental_prices_job(spark, tables, out)) == before


def test_a_run_that_stopped_is_taken_up(spark, tables, tmp_path, monkeypatch):
    whole = contents(incremental.incremental_prices_job(spark, tables, f"{tmp_path}/whole"))
    days, changes = incremental.arrival_days(spark, tables), incremental.price_changes

    def stop(spark, out_dir, day):
        if day == days[2]:
            raise RuntimeError("stopped")
        return changes(spark, out_dir, day)

    monkeypatch.setattr(incremental, "price_changes", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.incremental_prices_job(spark, tables, f"{tmp_path}/again")
    monkeypatch.undo()
    assert contents(incremental.incremental_prices_job(spark, tables, f"{tmp_path}/again")) == whole
