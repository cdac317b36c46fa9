"""Correlated instruments against a plain computation, on closes made up for the tests."""

import random
import statistics
from itertools import combinations

import pytest

from tickwatch.operators import co_movement as co
from tickwatch.operators.bars import BAR_MS

BARS = "feed string, code string, bar_start long, close double"


def made_up_closes(seed):
    """Random closes with gaps; FLAT never moves, and STEP moves only in bars that LATE lacks."""
    draw = random.Random(seed)
    rows = []
    for feed, code in [("stock", c) for c in ["A", "B", "a", "é", "FLAT", "STEP", "LATE"]] + [("forex", "A"), ("forex", "EUR/USD")]:
        for bar in range(-40, 120):
            if draw.random() < 0.1 or code == "LATE" and bar < 20:
                continue
            moves = code != "FLAT" and (code != "STEP" or bar < 10)
            rows.append((feed, code, bar * BAR_MS, 100.0 + draw.randrange(9) if moves else 50.0))
    return rows + [("stock", "RARE", bar * BAR_MS, 1.0 + bar) for bar in range(12)]


def expected(rows, least):
    closes = {}
    for feed, code, start, close in rows:
        closes.setdefault((feed, code), {})[start] = close
    changes = {i: {t: (c - s[t - BAR_MS]) / s[t - BAR_MS] * 100 for t, c in s.items() if t - BAR_MS in s} for i, s in closes.items()}
    out = {}
    for a, b in combinations(sorted(changes), 2):
        shared = sorted(changes[a].keys() & changes[b].keys())
        if len(shared) >= least:
            x, y = [changes[a][t] for t in shared], [changes[b][t] for t in shared]
            constant = min(x) == max(x) or min(y) == max(y)
            out[*a, *b] = len(shared), None if constant else pytest.approx(statistics.correlation(x, y), abs=1e-9)
    return out


def found(df):
    return {(r.feed_a, r.code_a, r.feed_b, r.code_b): (r.bars, r.correlation) for r in df.collect()}


@pytest.mark.parametrize("blocks,slice_bars", [(1, 8064), (3, 50), (4, 7)])
def test_pairs_equal_a_plain_computation(spark, blocks, slice_bars):
    rows = made_up_closes(blocks)
    got = found(co.co_movement(co.bar_changes(spark.createDataFrame(rows, BARS)), blocks=blocks, slice_bars=slice_bars))
    want = expected(rows, 30)
    assert got == want
    assert got["stock", "LATE", "stock", "STEP"][1] is None and len(want) > 30


def test_scale_of_prices_changes_nothing(spark):
    rows = made_up_closes(9)
    scaled = [(f, c, t, close * 8 if c == "B" else close) for f, c, t, close in rows]
    one, two = (found(co.co_movement(co.bar_changes(spark.createDataFrame(r, BARS)))) for r in (rows, scaled))
    assert one == two


def test_no_bars_give_no_pairs(spark):
    assert co.co_movement(co.bar_changes(spark.createDataFrame([], BARS))).count() == 0
