"""Find benchmark items inside documents, also slightly changed copies.

Item-sized windows of a document are compared with the item by their weighted word shingles;
a document shorter than an item is one window.  A window that is similar enough misses little
of the item's weight, so it holds one of the item's rarest shingles: looking those up finds
every item that can match, and only these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import map_batches, table
from tickwatch.llm.shingles import ordered_shingles, word_hashes

WIDTH = 5
LEAST = 0.8
PART_CHARS = 16_000_000
ROUNDING = 1e-9


class Items(NamedTuple):
    """Benchmark items ready for the search.

    ``rarest`` has, by shingle width, the shingles to look up in ascending order and the item
    of each; ``known`` has all shingles in ascending order, and ``weights`` theirs.
    """
    ids: list
    lengths: list[int]
    sets: list[np.ndarray]
    rarest: dict[int, tuple[np.ndarray, np.ndarray]]
    known: np.ndarray
    weights: np.ndarray

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Weight of each shingle; those in no item weigh most."""
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[place] == shingles, self.weights[place], np.log1p(len(self.ids)))


def prepare(rows: list[tuple[object, str | None]]) -> Items:
    """Index ``(item_id, text)`` rows; items without words are left out."""
    words = [(i, word_hashes(text)) for i, text in rows]
    words = [(i, w) for i, w in words if len(w)]
    sets = [np.unique(ordered_shingles(w, WIDTH)) for _, w in words]
    known, seen = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
    items = Items([i for i, _ in words], [len(w) for _, w in words], sets, {}, known, np.log1p(len(sets) / seen))
    entries: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for k, shingles in enumerate(sets):
        weights = items.weigh(shingles)
        order = np.argsort(-weights, kind="stable")
        total = np.cumsum(weights[order])
        enough = np.searchsorted(total, (1 - LEAST + ROUNDING) * total[-1], side="right") + 1
        rare = shingles[order[:enough]]
        entries.setdefault(min(WIDTH, items.lengths[k]), []).append((rare, np.full(len(rare), k)))
    for width, found in entries.items():
        rare, owner = map(np.concatenate, zip(*found))
        order = np.argsort(rare, kind="stable")
        items.rarest[width] = rare[order], owner[order]
    return items


def _distinct_sums(weights: np.ndarray, count: int, earlier: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Weight of the distinct shingles among the ``count`` from each start.

    ``again`` has the places of repeated shingles, ``earlier`` where each occurred last.
    """
    total = np.append(0, np.cumsum(weights))
    sums = total[count:] - total[:-count]
    near = again - earlier < count
    earlier, again = earlier[near], again[near]
    first, last = np.maximum(again - count + 1, 0), np.minimum(earlier, len(sums) - 1)
    twice = (np.bincount(first, weights[again], len(sums) + 1) - np.bincount(last + 1, weights[again], len(sums) + 1))
    return sums - np.cumsum(twice)[:-1]


def find_items(text: str | None, items: Items) -> dict[int, tuple[float, int]]:
    """Position of each item found in ``text``, with its best similarity and first word."""
    words = word_hashes(text)
    found: dict[int, tuple[float, int]] = {}
    for width, (rare, owner) in items.rarest.items():
        if len(words) < width:
            continue
        own = ordered_shingles(words, width)
        hits = np.unique(own[rare[np.minimum(np.searchsorted(rare, own), len(rare) - 1)] == own])
        if not len(hits):
            continue
        ends = zip(np.searchsorted(rare, hits), np.searchsorted(rare, hits, side="right"))
        distinct, weights = np.unique(own), items.weigh(own)
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        repeats = order[:-1][same], order[1:][same]
        for item in np.unique(np.concatenate([owner[low:high] for low, high in ends])).tolist():
            wanted = items.sets[item]
            size = items.weigh(wanted).sum()
            if items.weigh(np.intersect1d(wanted, distinct, assume_unique=True)).sum() < (LEAST - ROUNDING) * size:
                continue
            count = min(items.lengths[item] - width + 1, len(own))
            shared = _distinct_sums(np.where(np.isin(own, wanted), weights, 0), count, *repeats)
            alike = shared / (_distinct_sums(weights, count, *repeats) + size - shared)
            start = int(np.argmax(alike >= alike.max() - ROUNDING))
            window = np.unique(own[start:start + count])
            exact = float(items.weigh(np.intersect1d(window, wanted)).sum() / items.weigh(np.union1d(window, wanted)).sum())
            if exact >= LEAST - ROUNDING:
                found[item] = exact, start
    return found


def item_parts(items: DataFrame) -> Iterator[Items]:
    """The benchmark in indexed parts of bounded text, each of which fits every task."""
    rows = items.select("item_id", "text").where("text is not null")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // PART_CHARS
    for part in range(parts):
        yield prepare([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
                       .orderBy("item_id", "text").collect()])


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)`` of each item found in a document.

    ``items`` has ``(item_id, text)``.  Every window of every whole text counts, and a text
    shorter than an item counts as a whole; a longer benchmark takes more passes over the documents.  Null and blank texts match nothing,
    repeated rows give repeated matches.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, similarity double, first_word int, n_words int"
    out = None
    for part in item_parts(items):
        def search(batch: pa.RecordBatch, part=part) -> pa.RecordBatch:
            rows = [(doc, part.ids[k], alike, start, part.lengths[k])
                    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for k, (alike, start) in sorted(find_items(text.as_py(), part).items())]
            return pa.record_batch(list(map(list, zip(*rows))) or [[]] * 5, schema=arrow)

        arrow = _arrow(schema, docs)
        found = map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), search, schema)
        out = found if out is None else out.union(found)
    return out


def _arrow(schema: str, docs: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for part in item_parts(items):
        @F.pandas_udf("boolean")
        def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([not find_items(text, part) for text in batch], dtype=bool)

        docs = docs.where(clean("text"))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark table."""
    return benchmark_matches(table(spark, data_dir, "documents", "doc_id", "text"),
                             table(spark, data_dir, "benchmark", "item_id", "text"))
