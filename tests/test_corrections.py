"""Corrections of stored stream anomalies, and warned falls, on rows made up for the tests."""

import random

from tickwatch.operators import falls
from tickwatch.sources import schemas
from tickwatch.streaming import corrections, feeds

ROWS = "seq bigint, time bigint, code string, percent_change double, num_of_std_away double, batch_start bigint"


def test_a_corrected_table_holds_the_true_rows_and_needs_no_further_change(spark, tmp_path):
    path = str(tmp_path / "anomalies")

    def frame(*rows):
        return spark.createDataFrame([(seq, 10 * seq, "A", change, 4.0, start) for seq, change, start in rows], ROWS)

    def contents():
        return {(r.seq, r.percent_change) for r in feeds.stored(spark, path, schemas.ANOMALIES).collect()}

    streamed = frame((1, 5.0, 0), (2, 6.0, 0), (3, 7.0, 10_000), (6, 1.0, 20_000))
    feeds.replace_buckets(streamed, streamed.select("batch_start").distinct(), path, "0")
    true = frame((1, 5.0, 0), (2, 6.5, 0), (4, 8.0, 30_000), (6, 1.0, 20_000))
    for _ in range(2):
        log = {(r.seq, r.change, r.percent_change, r.old_percent_change) for r in corrections.correct(spark, path, true).collect()}
        assert log == {(2, "update", 6.5, 6.0), (3, "delete", None, 7.0), (4, "insert", 8.0, None)}
        assert contents() == {(1, 5.0), (2, 6.5), (4, 8.0), (6, 1.0)}
    log = corrections.correct(spark, path, frame((1, 5.0, 0), (2, 6.0, 0), (4, 8.0, 30_000), (6, 1.0, 20_000))).collect()
    assert {(r.seq, r.change) for r in log} == {(2, "update"), (3, "delete"), (4, "insert")}
    assert contents() == {(1, 5.0), (2, 6.0), (4, 8.0), (6, 1.0)}


def test_deepest_falls_and_their_first_warning_equal_a_plain_search(spark):
    draw = random.Random(3)
    width, start = 300_000, 1_741_012_200_000
    bars = {(code, start + k * width): float(draw.randrange(95, 105)) for code in "ABCDEFGH" for k in range(0, 12, 1 + (code > "D"))}
    bars |= {("UP", start + k * width): 100.0 + k for k in range(3)}
    alerts = [(seq, start + draw.randrange(14 * width), draw.choice("ABCDEF"), draw.choice(["up", "down"]), draw.choice([0.0, 99.0]))
              for seq in range(60)]
    alerts = [(*a, a[1] + draw.randrange(width)) for a in alerts]
    found = falls.with_warnings(
        falls.deepest_falls(spark.createDataFrame([(*key, close) for key, close in bars.items()],
                                                  "code string, bar_start bigint, close double")),
        spark.createDataFrame(alerts, "seq bigint, time bigint, code string, direction string, alert_price double, batch_start bigint"))

    want = {}
    for code in "ABCDEFGH":
        times = sorted(t for c, t in bars if c == code)
        pairs = [((bars[code, b] - bars[code, a]) / bars[code, a] * 100, b, -a) for a in times for b in times
                 if a < b and bars[code, b] < bars[code, a]]
        if pairs:
            percent, trough, peak = min(pairs)
            warned = sorted((t, seq) for seq, t, c, direction, _, raised in alerts
                            if c == code and direction == "down" and t >= -peak + width and raised < trough + width)
            want[code] = (-peak, trough, percent, warned[0][1] if warned else None)
    assert {r.code: (r.peak_time, r.trough_time, r.fall_percent, r.alert_seq) for r in found.collect()} == want
    assert any(x[3] is not None for x in want.values()) and any(x[3] is None for x in want.values())
