"""Groups of texts whose word n-grams overlap: an exact Jaccard join in metric space.

Jaccard distance is a metric, so documents can be joined around pivots.  Unrelated texts
all lie at distance one from each other, where no pivot tells them apart; regions are
therefore first opened by signatures that every linked pair must share (see
``_signatures``).  Counts of shingles per bucket then bound from below how many elements two
documents of a signature group differ in, which parts those that only share a passage (see
``_plausible``): whatever stays connected is one region.  A region too large for one task is
cut into Voronoi cells around several pivots; a document within twice the link distance of
a cell's border is copied into that cell, which by the triangle inequality keeps every
linked pair together in some cell.  Before that, documents that have only frequent shingles
in common are parted by their rare ones (see ``_rare_groups``).  Cells are cut again while
they are large, and at last joined exactly, block against block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import map_batches, map_partitions, stored, table
from tickwatch.llm.components import components, spanning_links
from tickwatch.llm.shingles import scrambled, shingle_set

REGION_ROWS = 1024
PIVOTS = 8
CUTS = 2
SMALL_PARTS = 12
MARKS = 1 << 24
TALLIES = 1 << 18
TALLY_ROWS = 64
LEVEL_BITS = np.uint64(63)


def _size_classes(limit: int) -> list[int]:
    """First set size of each size class; classes grow by half."""
    starts = [1]
    while starts[-1] <= limit:
        starts.append(starts[-1] * 3 // 2 + 1)
    return starts


CLASSES = np.array(_size_classes(1 << 40))


def _signatures(shingles: np.ndarray, same: int, of: int) -> np.ndarray:
    """Hashes of which two sets share at least one if their Jaccard similarity is same/of.

    Sets of one size class are dealt by hash into one part more than the number of
    elements in which two linked sets of that class can differ, so some part is equal in
    both.  A set that may link into the next class is dealt by that class's rule as well.
    If the equal part is an empty one, each other part differs by one element; with few
    parts that case is met by hashing the other parts with one element left out.  (With
    over SMALL_PARTS parts it needs every part but an empty one to hold exactly one of the
    differences: odds under one in a million for a pair right at the threshold.)  The lowest
    bits of a hash name the size class it was made for.
    """
    n = len(shingles)
    own = int(np.searchsorted(CLASSES, n, side="right")) - 1
    levels = [own, own + 1] if n * of // same >= CLASSES[own + 1] else [own]
    content = scrambled(shingles + np.uint64(0x5851F42D4C957F2D))
    found = []
    for level in levels:
        differ = 2 * (int(CLASSES[level + 1]) - 1) * (of - same) // (of + same)
        if not differ:
            continue  # only equal sets link, and those are one entry already
        parts = (shingles % np.uint64(differ + 1)).astype(np.int64)
        order = np.argsort(parts, kind="stable")
        filled, starts = np.unique(parts[order], return_index=True)
        sums = np.add.reduceat(content[order], starts)
        tag = np.uint64(level << 40)
        start = len(found)
        found.append(scrambled(sums + scrambled(filled.astype(np.uint64) + tag)))
        if differ < SMALL_PARTS and len(filled) <= differ:
            ends = np.append(starts[1:], n)
            for empty in set(range(differ + 1)) - set(filled.tolist()):
                for k, part in enumerate(filled):
                    if ends[k] - starts[k] > 1:
                        less = sums[k] - content[order][starts[k]:ends[k]]
                        place = np.uint64((empty + 1) << 20 | int(part)) + tag
                        found.append(scrambled(np.append(less, sums[k]) + scrambled(place[None])))
        found[start:] = [keys & ~LEVEL_BITS | np.uint64(level) for keys in found[start:]]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    signed = values.view(np.int64 if values.dtype.itemsize == 8 else np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed))


def _bucket_counts(shingles: np.ndarray) -> np.ndarray:
    """Elements of a set per bucket, with four to eight of them in a bucket on average."""
    buckets = 1 << max(0, len(shingles).bit_length() - 3)
    counts = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.minimum(counts, 255).astype(np.uint8)


def _sets(words: int):
    """Size, content hashes and bucket counts of the shingles of each text."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, first, second, counts = [], [], [], []
        for text in batch.column("text"):
            s = shingle_set(text.as_py(), words)
            sizes.append(len(s))
            first.append(scrambled(s).sum(dtype=np.uint64))
            second.append(scrambled(s ^ np.uint64(0xD1342543DE82EF95)).sum(dtype=np.uint64))
            counts.append(_bucket_counts(s).tobytes())
        return pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
            "h1": pa.array(np.array(first, np.uint64).view(np.int64)),
            "h2": pa.array(np.array(second, np.uint64).view(np.int64)),
            "counts": pa.array(counts, pa.binary())})
    return run


def _keys(words: int, same: int, of: int):
    """A row for each signature of each text."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
        keys = [_signatures(s, same, of) if len(s) else s for s in sets]
        docs = np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in keys])
        flat = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        return pa.record_batch({"key": pa.array(flat.view(np.int64)), "doc_id": pa.array(docs, pa.int64())})
    return run


def _to_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (key, doc_id) to pairs of a document and the first one of its key.

    The size class for which the key was made goes with them.
    """
    key, pivot = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, docs = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        new = np.append(key is None or keys[0] != key, keys[1:] != keys[:-1])
        if not new[0]:
            docs, keys, new = np.append(pivot, docs), np.append(key, keys), np.append(True, new)
        first = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
        key, pivot = keys[-1], first[-1]
        level = keys & np.int64(LEVEL_BITS)
        pairs = np.unique(np.stack([first, level, docs], 1)[first != docs], axis=0)
        yield pa.record_batch({"region": pa.array(pairs[:, 0]), "level": pa.array(pairs[:, 1]),
                               "doc_id": pa.array(pairs[:, 2])})


def _plausible(sizes: np.ndarray, counts: list[np.ndarray], same: int, of: int) -> np.ndarray:
    """Which pairs of sets, in ascending order of size, their bucket counts allow to link.

    Two sets differ in at least as many elements as their bucket counts do in sum, so no
    linked pair is ruled out.  Wider counts are folded to the width of the smaller set's.
    """
    near = np.zeros((len(sizes), len(sizes)), bool)
    widths = np.array([len(c) for c in counts])
    for width in np.unique(widths):
        low, own, high = np.searchsorted(widths, [width, width + 1, 2 * width + 1])
        table = np.stack([np.minimum(c.reshape(-1, width).sum(0, dtype=np.int32), 255)
                          for c in counts[low:high]])
        for i in range(low, own):
            end = min(high, np.searchsorted(sizes, sizes[i] * of // same, side="right"))
            apart = np.abs(table[i + 1 - low:end - low] - table[i - low]).sum(1)
            near[i, i + 1:end] = (of + same) * apart <= (of - same) * (sizes[i] + sizes[i + 1:end])
    return near | near.T


def _split_groups(same: int, of: int):
    """Rows sorted by (region, level, n), a block of rows each at most, to groups that may link."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, found = None, [], []

        def close():
            if len(rows) > 1:
                ids, sizes, counts = zip(*rows)
                near = _plausible(np.array(sizes), [np.frombuffer(c, np.uint8) for c in counts], same, of)
                links = spanning_links(np.array(ids), near)
                found.extend(links + [(root, root) for root in {root for _, root in links}])

        for batch in batches:
            for region, level, *row in zip(*(batch.column(c).to_pylist() for c in
                                             ("region", "level", "doc_id", "n", "counts"))):
                if (region, level) != group:
                    close()
                    group, rows = (region, level), []
                rows.append(row)
            if found:
                yield _members(found)
                found.clear()
        close()
        yield _members(found)
    return run


def _members(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({"region": pa.array([root for _, root in found], pa.int64()),
                            "doc_id": pa.array([doc for doc, _ in found], pa.int64())})


def _candidate_groups(pairs: DataFrame, distinct_sets: DataFrame, same: int, of: int) -> DataFrame:
    """Overlapping groups ``(region, doc_id)`` that hold every linked pair together.

    Signature groups of up to a block of rows are split by their bucket counts; larger ones
    stay whole, to be cut around pivots.
    """
    group = ["region", "level"]
    members = pairs.union(pairs.select("region", "level", F.col("region").alias("doc_id")).distinct())
    large = stored(pairs.groupBy(group).count().where(F.col("count") >= REGION_ROWS).select(group), "large")
    counted = (members.join(large, group, "left_anti")
               .join(distinct_sets.select(F.col("first_id").alias("doc_id"), "n", "counts"), "doc_id")
               .repartition(*group).sortWithinPartitions(*group, "n"))
    split = map_partitions(counted, _split_groups(same, of), "region long, doc_id long")
    return split.union(members.join(large, group, "left_semi").select("region", "doc_id")).distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two short lists of sets."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    out = np.zeros((len(left), len(right)), np.float32)
    total = int(shared.sum())
    step = min(total, max(1, 4_000_000 // len(sets)))
    for low in range(0, total, step or 1):
        here = (column >= low) & (column < low + step)
        has = np.zeros((len(sets), step), np.float32)
        has[owner[here], column[here] - low] = 1
        out += has[:len(left)] @ has[len(left):].T
    return out.astype(np.int64)


def _joined(ids: np.ndarray, sets: list[np.ndarray], same: int, of: int) -> list[tuple[int, int]]:
    """A spanning forest of the exact links among a few documents."""
    sizes = np.array([len(s) for s in sets])
    both = _overlaps(sets, sets)
    near = of * both >= same * (sizes[:, None] + sizes[None, :] - both)
    return spanning_links(ids, near)


def _join_regions(same: int, of: int):
    """Rows sorted by region, at most a block of rows each, to exact links."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, sets, links = None, [], [], []

        def close():
            if len(ids) > 1:
                links.extend(_joined(np.array(ids), sets, same, of))

        for batch in batches:
            values = batch.column("shingles")
            for k, (r, doc) in enumerate(zip(batch.column("region").to_pylist(),
                                             batch.column("doc_id").to_pylist())):
                if r != region:
                    close()
                    region, ids, sets = r, [], []
                ids.append(doc)
                sets.append(np.asarray(values[k].values))
            if links:
                yield _links(links)
                links.clear()
        close()
        yield _links(links)
    return run


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()),
                            "b": pa.array([y for _, y in links], pa.int64())})


def _cells(same: int, of: int, borders: bool):
    """Compare each row with the pivots of its region, and name the Voronoi cells it is in.

    Gives a row for each pivot within reach: whether the document links to it and whether
    it is the nearest one.  Without ``borders`` only linked and nearest pivots count.
    """
    reach = 2 * (1 - same / of) + 1e-9

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, pivot, linked, nearest = [], [], [], []
        values = batch.column("shingles")
        for k, pivots in enumerate(batch.column("pivots")):
            own = np.asarray(values[k].values)
            others = [(p["doc_id"].as_py(), np.asarray(p["shingles"].values)) for p in pivots]
            both = _overlaps([own], [s for _, s in others])[0]
            union = np.array([len(own) + len(s) for _, s in others]) - both
            away = 1 - both / union
            within = away <= away.min() + reach if borders else of * both >= same * union
            within[away.argmin()] = True
            for j in np.flatnonzero(within):
                kept.append(k)
                pivot.append(others[j][0])
                linked.append(bool(of * both[j] >= same * union[j]))
                nearest.append(bool(j == away.argmin()))
        rows = batch.select(["region", "doc_id", "closed"]).take(pa.array(kept, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(pivot, pa.int64()), pa.array(linked, pa.bool_()), pa.array(nearest, pa.bool_())],
            names=["region", "doc_id", "closed", "pivot", "linked", "nearest"])
    return run


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of shingles, counted by the lowest bits of their hashes."""
    counts = np.zeros(TALLIES, np.int64)
    for batch in batches:
        values = batch.column("shingles").flatten().to_numpy().view(np.uint32)
        counts += np.bincount(values & np.uint32(TALLIES - 1), minlength=TALLIES)
    if counts.any():
        yield pa.record_batch({"part": pa.array(range(TALLY_ROWS), pa.int32()),
                               "counts": pa.array([c.tobytes() for c in np.split(counts, TALLY_ROWS)], pa.binary())})


def _add_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.record_batch({"part": pa.array(list(sums), pa.int32()),
                           "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})


def _frequencies(members: DataFrame) -> np.ndarray:
    """About how often shingles occur, by the lowest bits of their hashes: a table of fixed size."""
    schema = "part int, counts binary"
    out = np.zeros((TALLY_ROWS, TALLIES // TALLY_ROWS), np.int64)
    for part, counts in map_partitions(map_partitions(members, _tally, schema).repartition("part"),
                                       _add_tallies, schema).collect():
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def _rare_shingles(often: np.ndarray, same: int, of: int):
    """A row for each shingle of a set that can be the rarest one it shares with a linked set.

    ``place`` is the number of rarer shingles in the set, none of which the two then share.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, sizes, places = [], [], []
        regions = scrambled(batch.column("region").to_numpy().view(np.uint64))
        for region, values in zip(regions, batch.column("shingles")):
            own = np.asarray(values.values).view(np.uint32)
            order = np.lexsort((own, often[own & np.uint32(TALLIES - 1)]))
            rare = own[order[:len(own) + 1 + -same * len(own) // of]]
            keys.append(scrambled(rare.astype(np.uint64) + region))
            sizes.append(np.full(len(rare), len(own)))
            places.append(np.arange(len(rare)))
        docs = np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in keys])
        return pa.record_batch({"key": pa.array(np.concatenate(keys).view(np.int64)), "n": pa.array(np.concatenate(sizes)),
                                "place": pa.array(np.concatenate(places)), "doc_id": pa.array(docs)})
    return run


def _share_rarest(same: int, of: int):
    """Rows sorted by (key, n) to groups of the documents that may link by that shingle.

    A set that has ``place`` rarer shingles shares ``n - place`` at most, which is enough only
    for partners up to some size.  If that is below its own, a smaller partner has to be there.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first, alone, sizes, found = None, None, True, [], []
        for batch in batches:
            for key, n, place, doc in zip(*(batch.column(c).to_pylist() for c in ("key", "n", "place", "doc_id"))):
                if key != group:
                    group, first, alone, sizes = key, None, True, []
                most = (of + same) * (n - place) // same - n
                if most < n:
                    at = bisect_left(sizes, -(-same * n // of))
                    if at == len(sizes) or sizes[at] > most:
                        continue
                elif not sizes or sizes[-1] < n:
                    sizes.append(n)
                if first is None:
                    first = doc
                    continue
                if alone:
                    found.append((first, first))
                    alone = False
                found.append((doc, first))
            yield _members(list(dict.fromkeys(found)))
            found.clear()
    return run


def _rare_groups(rows: DataFrame, sets: DataFrame, same: int, of: int) -> DataFrame:
    """Overlapping groups ``(region, doc_id)`` inside regions that hold every linked pair together.

    Two linked sets share one of their rarest shingles.  So documents that have a passage in
    common with many others, and little else, are compared with few of them.  The order of
    shingles need not be exact, only the same for all.
    """
    members = rows.select("region", "doc_id").join(sets, "doc_id")
    keyed = map_batches(members, _rare_shingles(_frequencies(members), same, of), "key long, n long, place long, doc_id long")
    return map_partitions(keyed.repartition("key").sortWithinPartitions("key", "n", "doc_id"),
                          _share_rarest(same, of), "region long, doc_id long").distinct()


def _join_small(rows: DataFrame, sets: DataFrame, same: int, of: int) -> DataFrame:
    """Exact links inside regions of about a block of rows each."""
    dealt = (rows.select("region", "doc_id").join(sets, "doc_id")
             .repartition("region").sortWithinPartitions("region"))
    return map_partitions(dealt, _join_regions(same, of), "a long, b long")


def _closed_documents(cells: DataFrame) -> DataFrame:
    """Documents known to be connected to the main pivot of their region.

    The main pivot has the most links, or was connected before.  Documents linked to it,
    and those linked to a pivot that is linked to it, are connected with each other.  Where
    others were closed before, these count only if one of them is among those: nothing else
    shows that the two sets are connected, and closed documents are not compared again.
    """
    tally = cells.groupBy("region", "pivot").agg(
        F.max(F.col("closed") & (F.col("doc_id") == F.col("pivot"))).alias("before"), F.count_if("linked").alias("n"))
    main = tally.groupBy("region").agg(F.max_by("pivot", F.struct("before", "n", "pivot")).alias("main"))
    to_main = (cells.where("linked").join(main, "region").where("pivot = main")
               .select("region", F.col("doc_id").alias("pivot")))
    anchors = to_main.union(tally.where("before").select("region", "pivot")).distinct()
    joined = (cells.where("linked").join(anchors, ["region", "pivot"]).groupBy("region", "doc_id")
              .agg(F.max("closed").alias("closed")))
    met = joined.groupBy("region").agg(F.max("closed").alias("met"))
    sound = cells.groupBy("region").agg(F.max("closed").alias("any")).join(met, "region").where("met or not any")
    return joined.join(sound, "region", "left_semi").select("region", "doc_id")


def exact_links(regions: DataFrame, sets: DataFrame, same: int, of: int) -> DataFrame:
    """Links ``(a, b)`` that connect whatever is linked inside each region.

    ``regions`` has ``(region, doc_id)``, ``sets`` the shingles of every document in them.
    Each document is in one region.  Large ones fall apart into groups by rare shingles.
    Documents found connected are closed: two of them need no comparison any more, so only
    open ones are copied across the borders of cells, and cells without any are done.
    """
    rows, links = regions.withColumn("closed", F.lit(False)), None
    for cut in range(CUTS + 1):
        sizes = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("closed")).alias("n_open"))
        large = stored(sizes.where(F.col("n") > REGION_ROWS), "regions")
        found = _join_small(rows.join(large, "region", "left_anti"), sets, same, of)
        links = found if links is None else links.union(found)
        if large.isEmpty():
            break
        rows = rows.join(large, "region")
        if cut == CUTS:
            links = links.union(_join_small(_blocks(rows), sets, same, of))
            break
        chosen = (rows.groupBy("region", F.pmod(F.xxhash64("doc_id", F.lit(cut)), F.lit(PIVOTS)))
                  .agg(F.min("doc_id").alias("doc_id")).select("region", "doc_id"))
        pivots = (chosen.join(sets, "doc_id").groupBy("region")
                  .agg(F.collect_list(F.struct("doc_id", "shingles")).alias("pivots")))
        cells = stored(map_batches(
            rows.select("region", "doc_id", "closed").join(sets, "doc_id").join(pivots, "region"), _cells(same, of, cut > 0),
            "region long, doc_id long, closed boolean, pivot long, linked boolean, nearest boolean"), "cells")
        links = links.union(cells.where("linked and doc_id != pivot")
                            .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
        now = _closed_documents(cells).withColumn("now", F.lit(True))
        cells = (cells.join(now, ["region", "doc_id"], "left")
                 .withColumn("closed", F.col("closed") | F.col("now").isNotNull()))
        if cut == 0:
            cells = _rare_groups(rows, sets, same, of).join(cells.where("nearest").select("doc_id", "closed"), "doc_id")
        else:
            cells = (cells.where("nearest or not closed")
                     .withColumn("region", F.xxhash64("region", "pivot", F.lit(cut))))
        cells = stored(cells.select("region", "doc_id", "closed"), "cells")
        rows = cells.join(cells.where("not closed").select("region").distinct(), "region")
    return links


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal each region into blocks, and let every block meet every block of open documents."""
    half = REGION_ROWS // 2
    blocks, open_blocks = F.ceil(F.col("n") / half).cast("int"), F.ceil(F.col("n_open") / half).cast("int")
    left, right = F.pmod(F.xxhash64("doc_id"), blocks), F.pmod(F.xxhash64("doc_id", F.lit(1)), open_blocks)
    met = rows.select("region", "doc_id", left.alias("left"), F.explode(F.sequence(F.lit(0), open_blocks - 1)).alias("right"))
    meeting = rows.where("not closed").select(
        "region", "doc_id", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("left"), right.alias("right"))
    return met.union(meeting).select(F.xxhash64("region", F.col("left").cast("long"), F.col("right").cast("long"))
                                     .alias("region"), "doc_id")


def _short(shingles: np.ndarray) -> np.ndarray:
    """Upper halves of the hashes, which travel to every comparison of a document.

    Two of a pair's shingles agree by chance once in thousands of pairs, which matters only
    where one shingle decides: odds under one in a million.
    """
    return np.unique((shingles >> np.uint64(32)).astype(np.uint32))


def _spot():
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def _marks(regions: DataFrame) -> np.ndarray:
    """A bit for each hash value of an id in a region, of fixed size whatever their number.

    It spares a shuffle of texts: a text whose bit is not set is in no region.  Texts that
    share a bit with another by chance drop out in the next join.
    """
    place = _spot() + 1  # positions count from 1
    rows = (regions.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(MARKS // 8, np.uint8)
    for part, bits in rows:
        out[(part - 1) * 4096:part * 4096] = np.frombuffer(bits, np.uint8)
    return out


def similar_text_groups(docs: DataFrame, words: int = 5, same: int = 80, of: int = 100) -> DataFrame:
    """Component of each document under links of Jaccard similarity ``same / of`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Gives a row for each
    row: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words) and ``component_id``,
    the smallest id reachable by links.  A text with fewer words is one shingle.  A null or
    blank text has none and links with nothing; a null id has a null component.  Rows that
    repeat an id count as one document.  ``same / of`` must be two thirds at least.
    """
    if 3 * same < 2 * of:
        raise ValueError("the similarity must be two thirds at least")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(map_batches(texts, _sets(words), "doc_id long, n long, h1 long, h2 long, counts binary"), "sets")
    whole = sets.where("n > 0 and doc_id is not null")
    equal = stored(whole.groupBy("n", "h1", "h2").agg(F.min_by("counts", "doc_id").alias("counts"),
                                                      F.min("doc_id").alias("first_id")), "equal")
    copies = stored(whole.join(equal, F.col("doc_id") == F.col("first_id"), "left_anti")
                    .select("doc_id").distinct(), "copies")
    texts = texts.where("doc_id is not null").join(copies, "doc_id", "left_anti")
    keyed = (map_batches(texts, _keys(words, same, of), "key long, doc_id long")
             .repartition("key").sortWithinPartitions("key", "doc_id"))
    pairs = stored(map_partitions(keyed, _to_pivots, "region long, level long, doc_id long").distinct(), "pairs")
    finer = stored(_candidate_groups(pairs, equal, same, of), "groups")
    regions = stored(components(finer.select(F.col("region").alias("a"), F.col("doc_id").alias("b")))
                     .select(F.col("component").alias("region"), F.col("node").alias("doc_id")), "regions")

    marks = _marks(regions)

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        spots = batch.column("spot").to_numpy(zero_copy_only=False)
        kept = np.flatnonzero(marks[spots >> 3] >> (spots & 7).astype(np.uint8) & 1)
        batch = batch.take(pa.array(kept))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": _lists(
            [_short(shingle_set(t.as_py(), words)) for t in batch.column("text")])})

    near = stored(map_batches(texts.withColumn("spot", _spot()), shingles,
                              "doc_id long, shingles array<int>"), "shingles")
    groups = components(exact_links(regions, near, same, of))
    named = equal.select("n", "h1", "h2", "first_id").join(
        groups, F.col("first_id") == F.col("node"), "left")
    found = named.select("n", "h1", "h2", F.coalesce("component", "first_id").alias("component"))
    return (sets.select("doc_id", "n", "h1", "h2").join(found, ["n", "h1", "h2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct four-word runs."""
    return similar_text_groups(table(spark, data_dir, "documents", "doc_id", "text"), 4, 85, 100)
