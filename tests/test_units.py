"""Unit tests on small hand-built inputs: decoding, returns, baselines, detection, reports.

All rows here are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickwatch.operators import audit, baselines, decode, detect, reports, returns, subscriptions

FEED_DDL = "msg_id bigint, msg_partition int, msg_key string, payload string, arrival_ts timestamp"
TS = dt.datetime(2025, 3, 3, 15, 0, 0)


def feed(spark, payloads):
    rows = [(i, 0, None, p, TS) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_DDL)


def by_seq(df):
    return {r["seq"]: r for r in df.collect()}


def test_decode_stock_messages(spark):
    payloads = [
        '{"ticker":"AAA.NB","quote_time":1000,"bid_price_4d":999900,"ask_price_4d":1000100,"extra":1}',
        '{"ticker":"AAA.NB","quote_time":"2000","bid_price_4d":"1009900","ask_price_4d":"1010100"}',
        '{"ticker":"BBBB","quote_time":3000,"bid_price_4d":10000,"ask_price_4d":20000}',
        '{"ticker":"AAA.NB","quote_time":4000,"bid_price_4d":999900}',
        '{"ticker":"AAA.NB","quote_time":5000,"bid_price_4d":999900,"ask_price_4d":null}',
        '{bad',
        '{"ticker":"AAA.NB","quote_time":6000,"bid_price_4d":NaN,"ask_price_4d":1}',
        '{"ticker":"","quote_time":7000,"bid_price_4d":1,"ask_price_4d":1}',
        '{"ticker":"AAA.NB","quote_time":8000,"bid_price_4d":1,"ask_price_4d":1,}',
        '{"ticker":"X.NB.NB","quote_time":9000.5,"bid_price_4d":1,"ask_price_4d":1}',
        '{"ticker":"aa.nb","quote_time":1e4,"bid_price_4d":1,"ask_price_4d":1}',
    ]
    d = decode.decode_stock(feed(spark, payloads))
    got = {r["msg_id"]: r for r in d.collect()}
    assert (got[0]["time"], got[0]["code"], got[0]["bid_price"], got[0]["ask_price"]) == \
        (1000, "AAA", 99.99, 100.01)
    assert (got[1]["time"], got[1]["code"], got[1]["bid_price"]) == (2000, "AAA", 100.99)
    assert got[2]["code"] == "BBBB" and got[2]["reason"] is None
    assert got[3]["reason"] == "missing_field"
    assert got[4]["reason"] == "missing_field"
    assert got[5]["reason"] == "bad_json"
    assert got[6]["reason"] == "bad_value"
    assert got[7]["reason"] == "bad_value"
    assert got[8]["reason"] == "bad_json"
    assert got[9]["reason"] == "bad_value"
    assert got[10]["reason"] is None and got[10]["code"] == "aa.nb" and got[10]["time"] == 10000


def test_decode_forex_messages(spark):
    payloads = [
        '{"time":"2024-01-15T00:00:00.000Z","code":"EUR/USD","bid_price":1.25,"ask_price":1.75}',
        '{"time":"2024-01-15T00:00:01.000Z","code":"EUR/USD","bid_price":1.25}',
        '{"time":"2024-01-15T00:00:02Z","code":"EUR/USD","bid_price":"1.5","ask_price":2}',
        '{"time":"2024-02-30T00:00:00Z","code":"EUR/USD","bid_price":1,"ask_price":2}',
        '{"time":"2024-01-15 00:00:00Z","code":"EUR/USD","bid_price":1,"ask_price":2}',
        '{"time":"2024-01-15T00:00:03.5Z","code":"EUR/USD","bid_price":1,"ask_price":2}',
    ]
    got = {r["msg_id"]: r for r in decode.decode_forex(feed(spark, payloads)).collect()}
    assert (got[0]["time"], got[0]["code"], got[0]["bid_price"]) == (1705276800000, "EUR/USD", 1.25)
    assert got[1]["reason"] == "missing_field"
    assert got[2]["reason"] is None and got[2]["time"] == 1705276802000
    assert got[3]["reason"] == "bad_value"
    assert got[4]["reason"] == "bad_value"
    assert got[5]["time"] == 1705276803500


def test_copies_of_a_message_count_once(spark):
    p = '{"ticker":"A.NB","quote_time":1,"bid_price_4d":1,"ask_price_4d":3}'
    rows = [(7, 0, None, p, TS), (7, 0, None, p, TS), (8, 0, None, p, TS)]
    d = decode.decode_stock(spark.createDataFrame(rows, FEED_DDL))
    assert sorted(r["seq"] for r in decode.distinct_quotes(d).collect()) == [7, 8]
    replays = audit.replayed_messages(spark.createDataFrame(rows, FEED_DDL), "stock").collect()
    assert [(r["msg_id"], r["copies"]) for r in replays] == [(7, 2)]


QUOTES_DDL = "seq bigint, time bigint, code string, bid_price double, ask_price double"


def quotes_x3(spark):
    rows = [(1, 1000, "A", 99.0, 101.0), (2, 2000, "A", 109.0, 111.0),
            (3, 11000, "A", 54.0, 56.0), (4, 12000, "A", 65.0, 67.0),
            (5, 1000, "B", 0.0, 0.0), (6, 2000, "B", 9.0, 11.0)]
    return spark.createDataFrame(rows, QUOTES_DDL)


@pytest.mark.parametrize("bucket_ms", [1, 1000, 10_000, 600_000])
def test_percent_returns_whole_series(spark, bucket_ms):
    got = by_seq(returns.percent_returns(quotes_x3(spark), bucket_ms=bucket_ms))
    assert sorted(got) == [2, 3, 4]
    assert got[2]["percent_change"] == pytest.approx(10.0)
    assert got[3]["percent_change"] == pytest.approx(-50.0)
    assert got[4]["percent_change"] == pytest.approx(20.0)


def test_percent_returns_scoped_by_batch(spark):
    q = quotes_x3(spark).withColumn("batch", (F.col("time") / 10000).cast("bigint"))
    got = by_seq(returns.percent_returns(q, scope=["batch"], bounded_scope=True))
    assert sorted(got) == [2, 4]


def test_zero_mid_gives_minus_100_and_blocks_successor(spark):
    rows = [(1, 1, "Z", 10.0, 10.0), (2, 2, "Z", 0.0, 0.0), (3, 3, "Z", 5.0, 5.0)]
    got = by_seq(returns.percent_returns(spark.createDataFrame(rows, QUOTES_DDL), bucket_ms=1))
    assert sorted(got) == [2]
    assert got[2]["percent_change"] == pytest.approx(-100.0)


def test_log_returns_skip_nonpositive(spark):
    rows = [(1, 1, "L", 1.0, 1.0), (2, 2, "L", 0.0, 0.0), (3, 3, "L", 2.0, 2.0), (4, 4, "L", 4.0, 4.0)]
    got = by_seq(returns.log_returns(spark.createDataFrame(rows, QUOTES_DDL), bucket_ms=2))
    assert sorted(got) == [4]
    assert got[4]["log_return"] == pytest.approx(math.log(2.0))


RETURNS_DDL = "seq bigint, time bigint, code string, percent_change double"


def test_baselines_sample_stdev_and_minimum(spark):
    rows = [(i, i, "ALT", 1.0 if i % 2 else -1.0) for i in range(30)]
    rows += [(100 + i, i, "FLAT", 0.1) for i in range(30)]
    rows += [(200 + i, i, "FEW", float(i)) for i in range(29)]
    fit = {r["code"]: r for r in baselines.fit_baselines(
        spark.createDataFrame(rows, RETURNS_DDL), 123).collect()}
    assert set(fit) == {"ALT", "FLAT"}
    assert fit["ALT"]["mean"] == pytest.approx(0.0, abs=1e-12)
    assert fit["ALT"]["stdev"] == pytest.approx(math.sqrt(30 / 29))
    assert fit["FLAT"]["mean"] == pytest.approx(0.1, abs=1e-12)
    assert fit["FLAT"]["stdev"] == pytest.approx(0.0, abs=1e-12)
    assert fit["ALT"]["time"] == 123 and fit["ALT"]["n"] == 30


SNAP_DDL = "fit_time bigint, code string, mean double, stdev double"


def x5(spark):
    rets = [(1, 1, "A", 7.0), (2, 2, "A", 8.0), (3, 3, "A", -5.0), (4, 4, "A", -5.5),
            (5, 5, "A", -13.5), (6, 6, "A", 11.0), (7, 7, "Z", 1.0), (8, 8, "N", 99.0)]
    snaps = [(10, "A", 1.0, 2.0), (5, "A", 50.0, 0.1), (10, "Z", 0.0, 0.0)]
    return (spark.createDataFrame(rets, RETURNS_DDL), spark.createDataFrame(snaps, SNAP_DDL))


def test_detection_edges_and_scores(spark):
    rets, snaps = x5(spark)
    got = by_seq(detect.detect(rets, baselines.latest_snapshots(snaps)))
    assert sorted(got) == [2, 4, 5, 6, 7]
    assert got[2]["num_of_std_away"] == pytest.approx(4.0)
    assert got[4]["num_of_std_away"] == pytest.approx(2.75)
    assert got[7]["num_of_std_away"] is None
    titles = {r["seq"]: r["title"] for r in reports.anomaly_flags(
        detect.detect(rets, baselines.latest_snapshots(snaps)), "A").collect()}
    assert titles == {2: "+4", 4: "-2", 5: "-6", 6: "+5"}


def test_raising_k_only_removes(spark):
    rets, snaps = x5(spark)
    latest = baselines.latest_snapshots(snaps)
    k3 = {r["seq"] for r in detect.detect(rets, latest, 3.0).collect()}
    k4 = {r["seq"] for r in detect.detect(rets, latest, 4.0).collect()}
    assert k4 <= k3


def test_rollup_and_recent_filters(spark):
    rets, snaps = x5(spark)
    anomalies = detect.detect(rets, baselines.latest_snapshots(snaps))
    cases = [(0, 3, (5.5, 2.75, 3)), (0, 4, (-2.5, -1.25, 2)), (2, 3, (-2.5, -1.25, 2))]
    for since, intensity, want in cases:
        rows = reports.rollup(reports.recent(anomalies, since, intensity)).collect()
        assert [(r["code"], r["x"], r["y"], r["z"]) for r in rows] == [("A", *want)]
    assert reports.rollup(reports.recent(anomalies, 0, 10)).count() == 0


def test_latest_snapshot_ties(spark):
    snaps = spark.createDataFrame([
        (10, "T", 1.0, None), (10, "T", 2.0, 0.5), (10, "T", 3.0, 0.5), (9, "T", 9.0, 9.0),
        (10, "T", 3.0, 0.5), (4, "U", None, None)], SNAP_DDL)
    got = {r["code"]: r for r in baselines.latest_snapshots(snaps).collect()}
    assert (got["T"]["time"], got["T"]["mean"], got["T"]["stdev"]) == (10, 3.0, 0.5)
    assert got["U"]["mean"] is None


def test_asof_snapshot_never_uses_later_fits(spark):
    rets = spark.createDataFrame([(1, 4_999, "A", 1.0), (2, 5_000, "A", 1.0),
                                  (3, 200_000_000, "A", 1.0), (4, 10, "B", 1.0)], RETURNS_DDL)
    snaps = spark.createDataFrame([(5, "A", 0.0, 1.0), (100, "A", 0.0, 2.0),
                                   (100_000, "A", 0.0, 3.0)], SNAP_DDL)
    got = by_seq(baselines.attach_snapshot_asof(rets, snaps, F.col("time")))
    assert sorted(got) == [2, 3]
    assert got[2]["baseline_time"] == 5 and got[3]["baseline_time"] == 100_000


def test_rolling_snapshots_match_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = []
    for code in ["P", "Q"]:
        for i in range(400):
            rows.append((len(rows), rng.randrange(0, 10 * 86_400_000), code, rng.gauss(0.0, 1.0)))
    df = spark.createDataFrame(rows, RETURNS_DDL)
    got = {(r["period"], r["code"]): r for r in baselines.rolling_snapshots(df).collect()}
    for code in ["P", "Q"]:
        days = sorted({t // 86_400_000 for _, t, c, _ in rows if c == code})
        for d in days:
            prior = [v for _, t, c, v in rows if c == code and t < d * 86_400_000]
            key = (d * 86_400_000, code)
            if len(prior) < 30:
                assert key not in got
                continue
            mean = sum(prior) / len(prior)
            sd = math.sqrt(sum((v - mean) ** 2 for v in prior) / (len(prior) - 1))
            assert got[key]["n"] == len(prior)
            assert got[key]["mean"] == pytest.approx(mean, abs=1e-9)
            assert got[key]["stdev"] == pytest.approx(sd, rel=1e-9)


def test_bursts_x7_and_gap_edge(spark):
    rows = [(1, 0, "S", 1.0), (2, 60_000, "S", 2.0), (3, 120_001, "S", 3.0), (4, 30_000, "S", -1.0)]
    got = detect.bursts(spark.createDataFrame(rows, RETURNS_DDL).withColumn(
        "num_of_std_away", F.lit(1.0)), gap_ms=60_000, min_count=2, bucket_ms=50_000).collect()
    assert [(r["direction"], r["start_time"], r["end_time"], r["n"]) for r in got] == \
        [("up", 0, 60_000, 2)]


def test_bursts_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(i, rng.randrange(0, 2_000_000), rng.choice(["A", "B"]), rng.choice([-1.0, 1.0, 0.0]))
            for i in range(300)]
    gap, min_count = 30_000, 2
    got = {(r["code"], r["direction"], r["start_time"]): (r["end_time"], r["n"])
           for r in detect.bursts(spark.createDataFrame(rows, RETURNS_DDL), gap, min_count,
                                  bucket_ms=100_000).collect()}
    want = {}
    for code in ["A", "B"]:
        for sign, name in [(1.0, "up"), (-1.0, "down")]:
            seq = sorted((t, s) for s, t, c, v in rows if c == code and v == sign)
            chain = []
            for t, s in seq + [(None, None)]:
                if chain and (t is None or t - chain[-1] > gap):
                    if len(chain) >= min_count:
                        want[(code, name, chain[0])] = (chain[-1], len(chain))
                    chain = []
                if t is not None:
                    chain.append(t)
    assert got == want


def test_company_directory_later_row_wins(spark):
    rows = [(0, "A", "old", "S1", "I1"), (1, "B", " b ", None, "n/a"), (2, "A", "new", "S2", "I2"),
            (3, None, "x", "S", "I")]
    companies = spark.createDataFrame(rows, "row_no bigint, symbol string, name string, "
                                            "sector string, industry string")
    got = {r["symbol"]: r for r in reports.company_directory(companies).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["name"] == "new" and got["B"]["name"] == " b "


def test_palette_is_stable_and_well_formed(spark):
    import re

    companies = spark.createDataFrame([(0, "A", "Banks"), (1, "B", "Banks"), (2, "C", None),
                                       (3, "D", "Ölraffinerie")],
                                      "row_no bigint, symbol string, industry string")
    one = {r["industry"]: r["color"] for r in reports.industry_palette(companies).collect()}
    two = {r["industry"]: r["color"] for r in reports.industry_palette(
        companies.filter(F.col("symbol") == "A")).collect()}
    assert set(one) == {"Banks", "Ölraffinerie"}
    assert one["Banks"] == two["Banks"]
    for color in one.values():
        m = re.fullmatch(r"rgba\((\d+),(\d+),(\d+),0\.5\)", color)
        assert m and all(0 <= int(x) <= 255 for x in m.groups())


def test_watchlist_positions(spark):
    companies = spark.createDataFrame([(i * 2, f"S{i}") for i in range(5)] + [(11, "S1")],
                                      "row_no bigint, symbol string")
    got = subscriptions.stock_watchlist(companies, offset=1, size=3).collect()
    assert [(r["position"], r["symbol"], r["channel"]) for r in got] == \
        [(2, "S1", "S1.NB"), (3, "S2", "S2.NB"), (4, "S3", "S3.NB")]


def test_keyed_messages_round_trip(spark):
    import json

    q = quotes_x3(spark)
    for r in subscriptions.keyed_messages(q).collect():
        obj = json.loads(r["value"])
        assert set(obj) == {"time", "code", "bid_price", "ask_price", "seq"}
        assert obj["seq"] == r["seq"] and obj["code"] == r["key"]


def test_sliced_numbering_matches_row_number(spark):
    import random

    from tickwatch.operators import sequence

    rng = random.Random(11)
    rows = [(i, rng.randrange(0, 50_000), "K", 1.0, 2.0) for i in range(500)]
    df = spark.createDataFrame(rows, QUOTES_DDL)
    got = {r["seq"]: r["n"] for r in sequence.number_in_sequence(
        df, ["code"], ["time", "seq"], (F.col("time") / 3000).cast("bigint")).collect()}
    want = {seq: i + 1 for i, (t, seq) in enumerate(sorted((t, s) for s, t, *_ in rows))}
    assert got == want


def test_company_csv_reader(spark, tmp_path):
    from tickwatch.operators import subscriptions as subs
    from tickwatch.sources import tables

    # A made-up company list in the published CSV layout.
    path = tmp_path / "companies.csv"
    path.write_text(
        "Symbol,Name,LastSale,MarketCap,IPOyear,Sector,industry\n"
        "AAA,Alpha Inc.,10.5,1000000,1999,Finance,Banks\n"
        "BBB,Beta Corp.,n/a,n/a,n/a,n/a,n/a\n"
        "CCC,\"Gamma, Ltd.\",3.25,,2010,Technology,Software\n")
    df = tables.companies_from_csv(spark, str(path))
    rows = df.orderBy("row_no").collect()
    assert [r["symbol"] for r in rows] == ["AAA", "BBB", "CCC"]
    assert rows[1]["last_sale"] is None and rows[2]["name"] == "Gamma, Ltd."
    watch = subs.stock_watchlist(df).collect()
    assert [(r["position"], r["symbol"]) for r in watch] == [(2, "BBB"), (3, "CCC")]


def test_jdbc_round_trip_with_partitioned_read(spark):
    import uuid

    from tickwatch.sources import storage

    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    rows = [(i, f"C{i % 3}", float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "seq bigint, code string, percent_change double")
    storage.jdbc_append(df, url, "returns_t", column_types="code VARCHAR(16)")
    back = storage.jdbc_read(spark, url, "returns_t", partition_column="seq", lower=0,
                             upper=100, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_dates_do_not_depend_on_session_zone(spark):
    from tickwatch.functions import timecols

    # 2025-03-10 03:30 UTC is 2025-03-09 23:30 in New York (daylight time since 07:00 UTC).
    df = spark.createDataFrame([(1741577400000,)], "t bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(timecols.local_date(F.col("t")).alias("ny"),
                            timecols.utc_date(F.col("t")).alias("utc")).first()
            assert (row["ny"], row["utc"]) == (dt.date(2025, 3, 9), dt.date(2025, 3, 10))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_json_records_of_bubbles(spark):
    import json

    rows = spark.createDataFrame([("A", 1.5, -2.0, 3, None)],
                                 "name string, x double, y double, z bigint, color string")
    got = [json.loads(r["json"]) for r in reports.json_records(rows).collect()]
    assert got == [{"name": "A", "x": 1.5, "y": -2.0, "z": 3}]


def test_flag_title_truncates_and_never_overflows(spark):
    from tickwatch.functions import labels

    df = spark.createDataFrame([(1.0, 4.99), (-2.0, 0.5), (0.0, 3.0), (5.0, 1e25), (1.0, None)],
                               "pct double, score double")
    got = [r[0] for r in df.select(labels.flag_title(F.col("pct"), F.col("score"))).collect()]
    assert got[:3] == ["+4", "-0", "-3"]
    assert got[3].startswith("+1") and len(got[3]) == 27
    assert got[4] is None


def test_absurd_quote_time_gets_no_date_instead_of_failing(spark):
    from tickwatch.functions import timecols

    df = spark.createDataFrame([(5_000_000_000_000_000,), (1741577400000,)], "t bigint")
    got = df.select(timecols.utc_date(F.col("t")), timecols.local_date(F.col("t"))).collect()
    assert tuple(got[0]) == (None, None)
    assert tuple(got[1]) == (dt.date(2025, 3, 10), dt.date(2025, 3, 9))
