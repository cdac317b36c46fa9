"""Skew-safe sequential scans over long per-key series.

A plain ``lag`` over ``Window.partitionBy(code)`` sends every quote of a symbol to one
task; a symbol carrying a third of the feed would then sort a third of the data in one
task.  Here the window runs per ``(key, time bucket)`` instead, so a hot symbol is spread
over as many tasks as it has buckets, and the first row of each bucket takes its
predecessor from a small per-bucket table (one row per key and bucket, built with a
partial aggregate) of each bucket's last row, carried forward by a window over that
small table.  The result is the same as the unbucketed window.

The bucket must be non-decreasing along the sort order (a floor of the leading time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.sources import storage

# Width of the time slices a series is cut into.  A window task then holds at most one
# slice of one symbol: for a symbol with 10 % of a month's feed, a day is half a percent of
# all rows.  Most symbols have few quotes in a short time, so narrower slices would make the
# per-slice table about as long as the feed; pass them for a feed with very busy symbols.
DEFAULT_BUCKET_MS = 86_400_000

# Stored bytes of a feed whose quotes one task sorts: about 130,000 messages.
TASK_BYTES = 4 << 20

_BUCKET = "_slice"
_PREV = "_prev"
_CARRY = "_carry"
_LAST = "_last"


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """A feed's rows hash-partitioned by ``keys``, into more tasks the longer the feed is.

    Left to itself, Spark merges partitions until each core has one, up to a size in
    compressed bytes of which a sort takes ten times as much memory.  A stated number keeps what
    a task sorts the same for any length of the feed.
    """
    tasks = storage.input_bytes(df) // TASK_BYTES
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(tasks, *keys)
    return df.repartition(*keys)


def _slice(df: DataFrame, keys: list[str], bucket: Column, whole_feed: bool = False) -> DataFrame:
    """Rows with their slice, hash-partitioned by (keys, slice).

    Keys and slice must be non-null (rows without them have no sequence).  Stating that
    as a filter here gives both branches built on these rows the same plan, so their
    shuffle is shared instead of recomputed.
    """
    with_slice = df.withColumn(_BUCKET, bucket)
    not_null = F.col(_BUCKET).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rows = with_slice.filter(not_null)
    return deal(rows, *keys, _BUCKET) if whole_feed else rows.repartition(*keys, _BUCKET)


def _with_lag(df: DataFrame, keys: list[str], order: Sequence[str], cols: Sequence[str],
              dedupe_on: Sequence[str] | None) -> DataFrame:
    """Add the struct of ``cols`` of the previous row, which is null in the first row.

    Copies of a row lie next to each other in the order, so all but the first are told by
    the row before them; nothing has to be held in memory to drop them.
    """
    taken = dict.fromkeys([*cols, *(dedupe_on or [])])
    rows = df.withColumn(_PREV, F.lag(F.struct(*taken)).over(Window.partitionBy(*keys).orderBy(*order)))
    if not dedupe_on:
        return rows
    copy = F.col(_PREV).isNotNull()
    for c in dedupe_on:
        copy = copy & F.col(_PREV)[c].eqNullSafe(F.col(c))
    return rows.filter(~copy)


def previous_in_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         cols: Sequence[str], bucket: Column, prefix: str = "prev_",
                         dedupe_on: Sequence[str] | None = None, whole_feed: bool = False) -> DataFrame:
    """Add ``<prefix><c>``: the value of ``c`` in the previous row of the same ``keys``.

    ``order`` must give a total order within a key.  With ``dedupe_on``, which ``order`` must
    hold, copies of a row (equal on ``keys + order``) count once.  ``whole_feed`` spreads a
    long table over more tasks (see ``deal``).
    """
    keys, order, cols = list(keys), list(order), list(cols)
    sliced = _slice(df, keys, bucket, whole_feed)
    rows = _with_lag(sliced, [*keys, _BUCKET], order, cols, dedupe_on)

    # The per-slice table is built from the same shuffled rows and takes every column of
    # them, so column pruning leaves both branches with the same shuffle, which is then
    # reused: the input is scanned and shuffled once.
    data_cols = [c for c in sliced.columns if c not in (*keys, _BUCKET)]
    last = (sliced.groupBy(*keys, _BUCKET)
            .agg(F.max_by(F.struct(*data_cols), F.struct(*order)).alias(_LAST)))
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = last.select(*keys, _BUCKET,
                        F.lag(F.struct(*[F.col(_LAST)[c].alias(c) for c in cols]))
                        .over(across).alias(_CARRY))

    joined = rows.join(carry, [*keys, _BUCKET], "left")
    prev = {c: F.when(F.col(_PREV).isNotNull(), F.col(_PREV)[c]).otherwise(F.col(_CARRY)[c]) for c in cols}
    return (joined.withColumns({f"{prefix}{c}": prev[c] for c in cols})
            .drop(_PREV, _CARRY, _BUCKET))


def previous_in_scope(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      cols: Sequence[str], prefix: str = "prev_",
                      dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Plain windowed lag when ``keys`` already bound the group size (e.g. a 10 s batch)."""
    keys = list(keys)
    return _with_lag(df.repartition(*keys), keys, order, cols, dedupe_on).withColumns(
        {f"{prefix}{c}": F.col(_PREV)[c] for c in cols}).drop(_PREV)


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                  bucket: Column, out: str) -> DataFrame:
    """``out`` = last non-null ``col`` at or before each row within ``keys`` (same slicing)."""
    keys, order = list(keys), list(order)
    sliced = _slice(df, keys, bucket)
    within = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = sliced.withColumn(_PREV, F.last(col, ignorenulls=True).over(within))
    # One row per slice: its last row with a non-null value (whole row, so the shuffle is
    # shared with ``rows``), then the last non-null value of any earlier slice of the key.
    data_cols = [c for c in sliced.columns if c not in (*keys, _BUCKET)]
    present = F.col(col).isNotNull()
    last = (sliced.groupBy(*keys, _BUCKET)
            .agg(F.max_by(F.struct(*data_cols), F.when(present, F.struct(*order))).alias(_LAST)))
    across = (Window.partitionBy(*keys).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = last.select(*keys, _BUCKET,
                        F.last(F.col(_LAST)[col], ignorenulls=True).over(across).alias(_CARRY))
    joined = rows.join(carry, [*keys, _BUCKET], "left")
    return (joined.withColumn(out, F.coalesce(F.col(_PREV), F.col(_CARRY)))
            .drop(_PREV, _CARRY, _BUCKET))


def number_in_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       bucket: Column, out: str = "n") -> DataFrame:
    """``out`` = 1, 2, ... along ``order`` within ``keys``, without one task per key.

    Rows are numbered within each (key, slice); each slice's offset is the running count
    of earlier slices, from a small per-slice count table (a partial aggregate).
    """
    keys, order = list(keys), list(order)
    sliced = _slice(df, keys, bucket)
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    rows = sliced.withColumn(_PREV, F.row_number().over(within))
    # Counting whole-row structs keeps every column in this branch, so the shuffle is
    # shared with ``rows`` instead of recomputed.
    data_cols = [c for c in sliced.columns if c not in (*keys, _BUCKET)]
    counts = sliced.groupBy(*keys, _BUCKET).agg(F.count(F.struct(*data_cols)).alias(_LAST))
    before = (Window.partitionBy(*keys).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, _BUCKET,
                            F.coalesce(F.sum(_LAST).over(before), F.lit(0)).alias(_CARRY))
    joined = rows.join(offsets, [*keys, _BUCKET], "left")
    return (joined.withColumn(out, (F.col(_PREV) + F.col(_CARRY)).cast("bigint"))
            .drop(_PREV, _CARRY, _BUCKET))
