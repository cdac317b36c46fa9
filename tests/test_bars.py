"""Laws of price bars and market moves, on quotes made up for the tests."""

import random
import statistics
from collections import defaultdict

import pytest

from tickwatch.operators import bars

QUOTES = "seq bigint, time bigint, code string, bid_price double, ask_price double"


def made_up_quotes(seed, codes="ABCDE"):
    draw = random.Random(seed)
    rows = []
    for seq in range(1500):
        price = draw.choice([0.0, *[90.0 + draw.randrange(20) for _ in range(9)]])
        rows.append((seq, draw.randrange(40) * 60_000, draw.choice(codes), price, price))
    return rows + rows[::7]


def contents(df):
    return sorted(map(tuple, df.select("code", "bar_start", "open", "high", "low", "close", "quotes").collect()))


def test_wide_bars_follow_from_narrow_ones(spark):
    quotes = spark.createDataFrame(made_up_quotes(1), QUOTES)
    narrow = bars.price_bars(quotes)
    assert contents(bars.wider_bars(narrow, 600_000)) == contents(bars.price_bars(quotes, 600_000))
    assert all(low <= min(first, last) and max(first, last) <= high for _, _, first, high, low, last, _ in contents(narrow))


@pytest.mark.parametrize("codes", ["ABCD", "ABCDE"])
def test_market_change_is_the_median_of_all_codes(spark, codes):
    got = bars.market_moves(bars.price_bars(spark.createDataFrame(made_up_quotes(2, codes), QUOTES))).collect()
    changes = defaultdict(list)
    for row in got:
        changes[row.bar_start].append(row.percent_change)
    assert {len(x) for x in changes.values()} == {len(codes)}
    for row in got:
        assert row.market_change == pytest.approx(statistics.median(changes[row.bar_start]))
        assert row.excess_change == row.percent_change - row.market_change
