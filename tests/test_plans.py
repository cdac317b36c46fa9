"""Physical plan checks: pruning, pushdown, broadcast joins, no Python in batch paths."""

import tempfile

from oracle import data_dir
from tickwatch.operators import decode, sequence
from tickwatch.sources import storage, tables
from tickwatch.plans import bars, baselines, dashboard, detection, feeds, returns

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_reads_only_needed_columns(spark):
    text = plan(feeds.decode_stock_quotes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<msg_id:bigint,payload:string>" in text


def test_detection_broadcasts_baselines_and_stays_in_jvm(spark):
    text = plan(detection.detect_anomalies(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_company_details_are_broadcast(spark):
    text = plan(dashboard.company_enriched_anomalies(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 2
    assert not any(node in text for node in PYTHON_NODES)


def test_returns_use_no_python(spark):
    for fn in (returns.percent_returns, returns.daily_scoped_returns, returns.log_returns,
               detection.anomaly_bursts, detection.point_in_time_anomalies):
        text = plan(fn(spark, data_dir("sf0.001")))
        assert not any(node in text for node in PYTHON_NODES), fn.__name__


def test_unknown_ticker_gives_no_points(spark):
    df = dashboard.ticker_price_series(spark, data_dir("sf0.001"), ticker="NO-SUCH-CODE")
    assert df.count() == 0


def test_per_symbol_windows_are_sliced_by_time(spark):
    import re

    for fn in (returns.percent_returns, detection.anomaly_bursts):
        text = plan(fn(spark, data_dir("sf0.001")))
        for spec in re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", text):
            items = [i.strip() for i in spec.split(",")]
            parts = [i for i in items if " ASC" not in i and " DESC" not in i]
            order = [i for i in items if " ASC" in i or " DESC" in i]
            if not any(p.startswith("code#") for p in parts):
                continue
            # Either a window over quotes within (code, slice), or one over the small
            # per-slice table of a code, ordered by slice.
            sliced = any(p.startswith("_slice#") for p in parts)
            over_slices = order and order[0].startswith("_slice#")
            assert sliced or over_slices, (fn.__name__, spec)


def test_decoded_quotes_are_estimated_in_proportion_to_their_feed(spark):
    feed = tables.read_table(spark, data_dir("sf0.01"), "stock_feed")
    size = lambda df: int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    assert size(decode.valid_rows(decode.decode_stock(feed))) > size(feed) / 4


def test_a_query_that_uses_returns_twice_decodes_the_feed_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for fn in (baselines.tail_report, dashboard.abnormal_movers_since):
            assert plan(fn(spark, data_dir("sf0.001"))).count("explode(array(from_json") == 1, fn.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_tasks_over_a_feed_grow_in_number_with_its_length(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_BYTES", 10_000)
    feed = tables.table_path(data_dir("sf0.001"), "stock_feed")
    tasks = storage.input_bytes(spark.read.parquet(feed)) // 10_000
    assert tasks > spark.sparkContext.defaultParallelism
    for fn in (returns.percent_returns, dashboard.price_series_export, bars.price_bars):
        assert f", {tasks}), REPARTITION_BY_NUM" in plan(fn(spark, data_dir("sf0.001"))), fn.__name__
