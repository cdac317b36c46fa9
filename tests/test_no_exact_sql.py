"""Queries whose result SQL cannot state exactly: checked against brute force or laws."""

import json
import math
import tempfile
import time

import pandas as pd
import pytest

from oracle import data_dir
from tickwatch.operators import detect
from tickwatch.plans import baselines, common, dashboard, detection, subscriptions
from tickwatch.streaming import continuous, rollups


def test_tail_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r["code"]: r for r in baselines.tail_quantiles_approx(spark, folder).collect()}
    rets = common.stock_returns(spark, folder).select("code", "percent_change").toPandas()
    assert got
    for code, values in rets.groupby("code")["percent_change"]:
        v = sorted(values)
        n = len(v)
        if n < 30:
            assert code not in got
            continue
        row = got[code]
        assert row["n"] == n
        tol = math.ceil(0.001 * n)
        for p, col in [(0.0015, "q_low"), (0.5, "q_median"), (0.9985, "q_high")]:
            exact = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == row[col]]
            assert ranks, (code, col)
            assert min(abs(r - exact) for r in ranks) <= tol, (code, col)


def test_bubble_chart_is_rollup_with_details_and_palette(spark):
    folder = data_dir("sf0.01")
    bubbles = dashboard.bubble_chart(spark, folder).collect()
    rollup = {r["code"]: r for r in dashboard.anomaly_rollup(spark, folder).collect()}
    palette = {r["industry"]: r["color"] for r in dashboard.industry_palette(spark, folder).collect()}
    directory = {r["symbol"]: r for r in dashboard.company_directory(spark, folder).collect()}
    assert [b["name"] for b in bubbles] == sorted(rollup)
    for b in bubbles:
        r = rollup[b["name"]]
        assert (b["x"], b["y"], b["z"]) == (r["x"], r["y"], r["z"])
        d = directory.get(b["name"])
        assert b["industry"] == (d["industry"] if d else None)
        assert b["color"] == (palette.get(b["industry"]) if b["industry"] is not None else None)


def test_keyed_publish_round_trips_subscribed_quotes(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="keyed-")
    msgs = subscriptions.keyed_quote_publish(spark, folder, out).collect()
    quotes = {r["seq"]: r for r in subscriptions.subscribed_stock_quotes(spark, folder).collect()}
    assert len(msgs) == len(quotes)
    for m in msgs:
        q = quotes[m["seq"]]
        obj = json.loads(m["value"])
        assert m["key"] == q["code"]
        assert obj == {"time": q["time"], "code": q["code"], "bid_price": q["bid_price"],
                       "ask_price": q["ask_price"], "seq": q["seq"]}


ANOMALY_DDL = "seq bigint, time bigint, code string, percent_change double, num_of_std_away double"


def test_closed_bursts_are_those_of_the_batch_and_late_anomalies_correct_them(spark):
    # Made-up anomalies for the test: two symbols, bursts and singletons.
    rows = [(1, 0, "A", 1.0, 4.0), (2, 600_000, "A", 2.0, 4.0), (3, 30_000, "A", -1.0, 4.0),
            (4, 3_000_000, "B", -2.0, 5.0), (5, 3_600_000, "B", -1.0, 5.0),
            (6, 90_000_000, "A", 1.0, 4.0)]
    open_burst = [(7, 200_000_000, "C", 1.0, 4.0), (8, 200_000_001, "C", 1.0, 4.0)]

    def found(df):
        return sorted(tuple(r) for r in df.collect())

    seen = spark.createDataFrame(rows, ANOMALY_DDL)
    with_open = spark.createDataFrame(rows + open_burst, ANOMALY_DDL)
    assert found(rollups.closed_bursts(with_open)) == found(detect.bursts(seen, 1_800_000, 2))
    late = spark.createDataFrame(rows + open_burst + [(9, 900_000, "A", 4.0, 4.0)], ANOMALY_DDL)
    assert ("A", "up", 0, 900_000, 3, 7.0) in found(rollups.closed_bursts(late))


FEED_DDL = "msg_id bigint, msg_partition int, msg_key string, payload string, arrival_ts timestamp"


def _msg(i, code, t, bid, ask, arrival_s):
    # Made-up quote messages for the test.
    p = json.dumps({"ticker": f"{code}.NB", "quote_time": t, "bid_price_4d": bid,
                    "ask_price_4d": ask})
    return (i, 0, code, p, pd.Timestamp(arrival_s, unit="s").to_pydatetime())


def test_continuous_returns_carry_state_across_restart(spark, tmp_path):
    from tickwatch.sources import schemas

    first = [_msg(1, "A", 1000, 100, 102, 0), _msg(2, "A", 2000, 110, 112, 1),
             _msg(3, "B", 1500, 50, 52, 1)]
    second = [_msg(4, "A", 11_000, 120, 122, 11), _msg(5, "A", 1500, 90, 92, 12),
              _msg(6, "B", 12_000, 0, 0, 12), _msg(4, "A", 11_000, 120, 122, 11),
              _msg(7, "B", 13_000, 60, 62, 13)]
    landing, job = tmp_path / "landing", continuous.ContinuousJob(str(tmp_path / "out"))
    for idx, batch in enumerate([first, second]):
        spark.createDataFrame(batch, FEED_DDL).coalesce(1).write.mode("append").parquet(str(landing))
        source = spark.readStream.schema(schemas.FEED).parquet(str(landing))
        job.start(source, available_now=True).awaitTermination()
        time.sleep(0.1)
    rets = {r["seq"]: r for r in job.stored(spark, continuous.RETURNS).collect()}
    late = {r["seq"] for r in job.stored(spark, continuous.LATE).collect()}
    assert late == {5}
    assert sorted(rets) == [2, 4, 6]
    assert rets[4]["lagged_price"] == pytest.approx(0.0111)
    assert rets[4]["percent_change"] == pytest.approx(100 * (0.0121 - 0.0111) / 0.0111)
    assert rets[6]["percent_change"] == -100.0


def test_empirical_band_anomalies_are_exactly_the_returns_outside_the_bands(spark):
    folder = data_dir("sf0.01")
    got = detection.empirical_band_anomalies(spark, folder).toPandas()
    bands = baselines.tail_quantiles_approx(spark, folder).toPandas().set_index("code")
    rets = common.stock_returns(spark, folder).select("seq", "code", "percent_change").toPandas()
    rets = rets[rets["code"].isin(bands.index)]
    lo = rets["code"].map(bands["q_low"])
    hi = rets["code"].map(bands["q_high"])
    want = set(rets[(rets["percent_change"] < lo) | (rets["percent_change"] > hi)]["seq"])
    assert set(got["seq"]) == want and len(want) > 0
    assert len(want) < 0.02 * len(rets)
