"""Which instruments move together: correlation of their price changes over shared bars.

Comparing every two instruments bar by bar would shuffle a row per pair and bar.  Instead,
instruments are dealt into blocks, and each pair of blocks is compared in one task per slice
of time by matrix products; Spark then adds up the slices.  An instrument's changes are
copied once per block, whatever the number of instruments.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.operators import baselines as B
from tickwatch.operators.bars import BAR_MS
from tickwatch.session import ship_package

#: Blocks that instruments are dealt into; a task compares two blocks with each other.
BLOCKS = 16
#: Bars per slice of time: four weeks of five-minute bars.
SLICE_BARS = 8064

MOMENTS = ["bars", "sum_a", "sum_b", "squares_a", "squares_b", "products"]
RANGES = ["low_a", "high_a", "low_b", "high_b"]
PARTIAL = ("feed_a string, code_a string, feed_b string, code_b string, "
           + ", ".join(f"{c} double" for c in MOMENTS + RANGES))


def bar_changes(bars: DataFrame, width_ms: int = BAR_MS, least: int = B.MIN_SAMPLES) -> DataFrame:
    """Percent change of each close against the close of the bar right before it.

    ``bars`` has ``feed``, ``code``, ``bar_start`` and ``close``.  A bar after a missing one has
    no change.  Instruments with fewer than ``least`` changes are left out.
    """
    instrument = Window.partitionBy("feed", "code")
    series = instrument.orderBy("bar_start")
    before = F.when(F.lag("bar_start").over(series) == F.col("bar_start") - width_ms, F.lag("close").over(series))
    changes = (bars.select("feed", "code", "bar_start", P.percent_change(F.col("close"), before).alias("percent_change"))
               .where("percent_change is not null"))
    return changes.withColumn("n", F.count(F.lit(1)).over(instrument)).where(F.col("n") >= least).drop("n")


def _range_of_constants(own: np.ndarray, own_seen: np.ndarray, seen: np.ndarray, shared: np.ndarray,
                        sums: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest change of each row's instrument over the bars shared with each column's.

    Only pairs whose sums leave open whether the series is constant are looked at; series that
    surely vary have the range of all numbers.
    """
    low, high = np.full(shared.shape, -np.inf), np.full(shared.shape, np.inf)
    unclear = shared * squares - sums ** 2 <= 1e-6 * shared * squares
    for row in np.flatnonzero(unclear.any(axis=1)):
        columns = np.flatnonzero(unclear[row])
        both = own_seen[row][:, None] & seen[columns].T
        low[row, columns] = np.where(both, own[row][:, None], np.inf).min(axis=0)
        high[row, columns] = np.where(both, own[row][:, None], -np.inf).max(axis=0)
    return low, high


def _block_moments(slice_bars: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Sums over shared bars for each two instruments of two blocks, in one slice of time."""
    def moments(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["feed", "code"], ignore_index=True)
        changes, seen = np.zeros((len(rows), slice_bars)), np.zeros((len(rows), slice_bars), bool)
        for k, (places, values) in enumerate(zip(rows["places"], rows["changes"])):
            changes[k, places], seen[k, places] = values, True
        a, b = (np.flatnonzero(rows["block"] == block) for block in key[:2])
        x, y, x_seen, y_seen = changes[a], changes[b], seen[a], seen[b]
        x_one, y_one = x_seen.astype(float), y_seen.astype(float)
        n, products = x_one @ y_one.T, x @ y.T
        x_sum, y_sum, x_squares, y_squares = x @ y_one.T, x_one @ y.T, x ** 2 @ y_one.T, x_one @ (y ** 2).T
        x_range = _range_of_constants(x, x_seen, y_seen, n, x_sum, x_squares)
        y_range = [r.T for r in _range_of_constants(y, y_seen, x_seen, n.T, y_sum.T, y_squares.T)]
        i, j = np.nonzero((n > 0) & ((key[0] != key[1]) | (a[:, None] < b)))
        names = {f"{c}_{side}": rows[c].to_numpy()[at] for side, at in (("a", a[i]), ("b", b[j])) for c in ("feed", "code")}
        numbers = [n, x_sum, y_sum, x_squares, y_squares, products, *x_range, *y_range]
        return pd.DataFrame(names | {c: m[i, j] for c, m in zip(MOMENTS + RANGES, numbers)})

    return moments


def co_movement(changes: DataFrame, least: int = B.MIN_SAMPLES, width_ms: int = BAR_MS,
                blocks: int = BLOCKS, slice_bars: int = SLICE_BARS) -> DataFrame:
    """Correlation of every two instruments with changes in at least ``least`` of the same bars.

    ``changes`` is what ``bar_changes`` returns.  The correlation is null when either series is
    constant over the shared bars.  A task holds the changes of two blocks for ``slice_bars``
    bars; raise ``blocks`` with the number of instruments.
    """
    ship_package(changes.sparkSession)
    bar = F.floor(F.col("bar_start") / width_ms)
    placed = F.struct(F.pmod(bar, F.lit(slice_bars)).cast("int").alias("place"), "percent_change")
    series = (changes.groupBy("feed", "code", F.floor(bar / slice_bars).alias("slice")).agg(F.collect_list(placed).alias("at"))
              .select("feed", "code", "slice", F.col("at.place").alias("places"), F.col("at.percent_change").alias("changes"),
                      F.pmod(F.xxhash64("feed", "code"), F.lit(blocks)).cast("int").alias("block")))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = (series.withColumn("other", other)
              .withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")}))
    partial = paired.groupBy("block_a", "block_b", "slice").applyInPandas(_block_moments(slice_bars), PARTIAL)
    total = (partial.groupBy("feed_a", "code_a", "feed_b", "code_b")
             .agg(*(F.sum(c).alias(c) for c in MOMENTS), *(F.min(c).alias(c) for c in ("low_a", "low_b")),
                  *(F.max(c).alias(c) for c in ("high_a", "high_b")))
             .where(F.col("bars") >= least))
    spread = [F.col("bars") * F.col(f"squares_{s}") - F.col(f"sum_{s}") ** 2 for s in "ab"]
    correlation = (F.col("bars") * F.col("products") - F.col("sum_a") * F.col("sum_b")) / F.sqrt(spread[0]) / F.sqrt(spread[1])
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")) & (spread[0] > 0) & (spread[1] > 0)
    one, two = (F.struct(F.col(f"feed_{s}").alias("feed"), F.col(f"code_{s}").alias("code")) for s in "ab")
    return (total.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), F.col("bars").cast("long").alias("bars"),
                         F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
            .select(F.col("a.feed").alias("feed_a"), F.col("a.code").alias("code_a"),
                    F.col("b.feed").alias("feed_b"), F.col("b.code").alias("code_b"), "bars", "correlation"))
