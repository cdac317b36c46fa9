"""Streams over several landed files store what one pass over all messages gives.

All messages here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from tickwatch.sources import schemas
from tickwatch.streaming import continuous, feeds, rollups

START = dt.datetime(2025, 3, 18, 15, 0, 0)
SNAPSHOTS = "fit_time bigint, code string, mean double, stdev double"


def message(number, second, price, code="A"):
    arrival = START + dt.timedelta(seconds=second)
    payload = json.dumps({"ticker": code, "quote_time": 1_742_310_000_000 + number,
                          "bid_price_4d": price, "ask_price_4d": price})
    return (number, 0, code, payload, arrival)


FIRST = [message(1, 0, 100), message(2, 3, 110), message(5, 1200, 100), (9, 0, None, "{", START)]
SPLIT_BUCKET = [message(3, 6, 121), message(6, 1201, 150)]
LATE_AND_COPIES = [message(4, 7, 242), message(7, 1, 50, "B"), message(8, 2, 100, "B"), FIRST[1], FIRST[3]]


@pytest.fixture
def landing(spark, tmp_path):
    snapshots = [(1, "A", 0.0, 5.0), (1, "B", 0.0, 5.0)]
    spark.createDataFrame(snapshots, SNAPSHOTS).write.parquet(f"{tmp_path}/stock_distributions.parquet")

    def land(rows):
        (spark.createDataFrame(rows, schemas.FEED).coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/stock_feed.parquet"))
    return str(tmp_path), land


def results(spark, job, totals):
    tables = [(job.prices_path, schemas.STOCK_PRICES), (job.anomalies_path, schemas.ANOMALIES),
              (job.quarantine_path, schemas.REJECTS)]
    found = [sorted(map(tuple, feeds.stored(spark, *t).collect())) for t in tables]
    return found + [sorted((r.code, round(r.x, 6), round(r.y, 6), r.z) for r in totals.current(spark).collect())]


def job_with_totals(folder, out):
    job = feeds.FeedJob("stock", folder, f"{folder}/{out}")
    totals = rollups.SymbolTotals(job.anomalies_path, f"{job.out_dir}/totals", 0, 3.0)
    job.after_batch = totals.update
    return job, totals


def test_landings_and_replays_leave_the_rows_of_one_pass(spark, landing):
    folder, land = landing
    job, totals = job_with_totals(folder, "live")
    for rows in (FIRST, SPLIT_BUCKET, LATE_AND_COPIES):
        land(rows)
        job.start(spark, available_now=True).awaitTermination()
    live = results(spark, job, totals)

    assert [(r[0], r[7], round(r[8], 6)) for r in live[0]] == [
        (2, 0.01, 10.0), (3, 0.011, 10.0), (4, 0.0121, 100.0), (6, 0.01, 50.0), (8, 0.005, 100.0)]
    assert [r[0] for r in live[1]] == [4, 6, 8]
    assert [r[1] for r in live[2]] == [9]
    assert live[3] == [("A", 150.0, 30.0, 2), ("B", 100.0, 20.0, 1)]

    job.process_batch(spark.createDataFrame(LATE_AND_COPIES, schemas.FEED), 2)
    assert results(spark, job, totals) == live

    once, once_totals = job_with_totals(folder, "once")
    once.start(spark, available_now=True).awaitTermination()
    assert results(spark, once, once_totals) == live


def test_a_bucket_that_loses_its_anomalies_is_emptied(spark, landing):
    folder, land = landing
    job, totals = job_with_totals(folder, "live")
    land([message(1, 0, 100), message(3, 1, 200)])
    job.start(spark, available_now=True).awaitTermination()
    assert totals.current(spark).first().z == 1
    # A quote between the two makes each step small enough for the wider baseline.
    job.k = 15.0
    land([message(2, 2, 150)])
    job.start(spark, available_now=True).awaitTermination()
    assert feeds.stored(spark, job.anomalies_path, schemas.ANOMALIES).isEmpty()
    assert totals.current(spark).isEmpty()


def test_alerts_are_the_same_for_one_landing_many_and_a_replay(spark, landing):
    folder, land = landing
    tables = (continuous.RETURNS, continuous.LATE, continuous.MOVES, continuous.ALERTS)

    def run(out):
        job = continuous.ContinuousJob(f"{folder}/{out}", folder)
        job.start(feeds.feed_stream(spark, folder, "stock_feed"), available_now=True).awaitTermination()
        return job

    def found(job):
        return [sorted(map(tuple, job.stored(spark, name).collect())) for name in tables]

    late = message(0, 20, 900)  # older than the quotes of an earlier bucket
    for rows in (FIRST, SPLIT_BUCKET, [LATE_AND_COPIES[0], *LATE_AND_COPIES[3:], late]):
        land(rows)
        live = run("live")
    before = found(live)
    assert [r[0] for r in before[0]] == [2, 3, 4, 5, 6] and [r[0] for r in before[1]] == [0]
    assert [(r[0], r[3], r[4], round(r[5], 6)) for r in before[3]] == [(6, "up", 1_742_310_000_004, 150.0)]
    live.process_batch(spark.createDataFrame(SPLIT_BUCKET, schemas.FEED), 1)
    assert found(live) == before == found(run("once"))
