"""Silences of trading sessions against a plain search, on quotes made up for the tests."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

from tickwatch.operators import silences

ZONE = ZoneInfo("America/New_York")


def test_silences_equal_a_plain_search_across_the_change_to_daylight_time(spark):
    draw = random.Random(5)
    days = [dt.date(2025, 3, 7), dt.date(2025, 3, 10)]
    opens = {day: int(dt.datetime(day.year, day.month, day.day, 9, 30, tzinfo=ZONE).timestamp() * 1000) for day in days}
    quotes = [(seq, opens[draw.choice(days)] + draw.randrange(-30, 440) * 60_000, draw.choice("ABX")) for seq in range(90)]
    edges = [(90, opens[days[0]], "C"), (91, opens[days[1]] + 23_400_000, "C"), (92, 10 ** 17, "A")]
    rows = quotes + edges + quotes[:20]
    symbols = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "code string")
    found = silences.session_silences(
        silences.quoted_sessions(spark.createDataFrame(rows, "seq bigint, time bigint, code string")), symbols)

    want = set()
    for day, start in opens.items():
        for symbol in "ABCD":
            times = sorted(t for _, t, code in quotes + edges if code == symbol and start <= t < start + 23_400_000)
            cuts = [start, *times, start + 23_400_000]
            longest, at = max((b - a, -a) for a, b in zip(cuts, cuts[1:]))
            want.add((symbol, day, len(times), -at, longest))
    assert {tuple(row) for row in found.collect()} == want
