"""Audit how the sources of each language differ in the words they use.

Words are counted by single-pass indexing: a task fills a block of postings until it is large,
writes it as a run sorted by term and begins the next.  The shuffle deals the runs to shards by
a hash of the term, where Spark's sort merges them, and sums of equal postings are frequencies.
A pass over the frequencies then adds up, for each two sources, by how much every term moves
their divergence away from that of two sources without it.  All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.common import map_partitions, stored, table

#: Fewest documents of a language that a term must occur in.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
BLOCK_POSTINGS = 250_000
CELLS = 2_000_000

#: ASCII letters in lower case, a space for all other ASCII; bytes of other characters stay.
TO_TERMS = bytes(b if b >= 128 else (b | 32 if chr(b).isalpha() else 32) for b in range(256))
KEYS = [("lang", "ascending"), ("term", "ascending"), ("source", "ascending")]


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings ``(lang, term, source, count, docs)`` in runs that are each sorted by term.

    The empty term stands for the source itself and keeps sources whose texts have no terms.
    """
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
    postings = 0

    def run() -> pa.RecordBatch:
        langs, sources, terms, found, within = [], [], [], [], []
        for (lang, source), own in counts.items():
            langs += [lang] * len(own)
            sources += [source] * len(own)
            terms += own
            found += own.values()
            within += map(docs[lang, source].__getitem__, own)
        rows = pa.table({"lang": pa.array(langs, pa.string()), "term": pa.array(terms, pa.binary()).view(pa.string()),
                         "source": pa.array(sources, pa.string()), "count": pa.array(found, pa.int64()),
                         "docs": pa.array(within, pa.int64())})
        return rows.sort_by(KEYS).combine_chunks().to_batches()[0]

    for batch in batches:
        for lang, source, text in zip(batch.column("lang"), batch.column("source"),
                                      batch.column("text").cast(pa.binary())):
            group = lang.as_py() or "", source.as_py() or ""
            terms = (text.as_py() or b"").translate(TO_TERMS).split()
            own = counts[group]
            postings -= len(own)
            own.update(terms)
            own[b""] = 0
            postings += len(own)
            docs[group].update({b"", *terms})
            if postings >= BLOCK_POSTINGS:
                yield run()
                counts.clear()
                docs.clear()
                postings = 0
    if counts:
        yield run()


def _begins(rows: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Where in sorted rows a new combination of ``keys`` begins."""
    new = np.zeros(rows.num_rows - 1, bool)
    for key in keys:
        new |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.append(True, new))


def merged(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up sorted postings, and list the sources and counts of each term.

    The last term of a batch waits for the next one, with one sum per source.
    """
    def terms(rows: pa.RecordBatch) -> pa.RecordBatch:
        starts = _begins(rows, "lang", "term")
        ends = pa.array(np.append(starts, rows.num_rows), pa.int32())
        out = pa.record_batch({"sources": pa.ListArray.from_arrays(ends, rows["source"]),
                               "counts": pa.ListArray.from_arrays(ends, rows["count"])} |
                              {key: rows[key].take(pa.array(starts)) for key in ("lang", "term")})
        docs = pa.array(np.add.reduceat(rows["docs"].to_numpy(), starts))
        kept = pc.or_(pc.greater_equal(docs, least), pc.equal(out["term"], ""))
        return out.select(["lang", "term", "sources", "counts"]).filter(kept)

    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if waiting is None else pa.concat_batches([waiting, batch])
        starts = _begins(rows, "lang", "term", "source")
        rows = pa.record_batch({key: rows[key].take(pa.array(starts)) for key in ("lang", "term", "source")} |
                               {c: pa.array(np.add.reduceat(rows[c].to_numpy(), starts)) for c in ("count", "docs")})
        last = int(_begins(rows, "lang", "term")[-1])
        if last:
            yield terms(pa.concat_batches([rows.slice(0, last)]))
        waiting = rows.slice(last)
    if waiting is not None:
        yield terms(pa.concat_batches([waiting]))


def frequencies(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term, sources, counts)`` of each term in at least ``least`` documents of a language.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty.  The empty term lists
    all sources of a language, with counts of 0.  A term's lists are as long as it has sources.
    """
    shards = (map_partitions(docs.select("lang", "source", "text"), runs,
                             "lang string, term string, source string, count long, docs long")
              .repartition("lang", "term").sortWithinPartitions("lang", "term", "source"))
    return map_partitions(shards, lambda batches: merged(batches, least),
                          "lang string, term string, sources array<string>, counts array<long>")


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / (total + terms))``, exact for up to 9e15 words."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + more
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Language:
    """The sources of a language, the words that each has of kept terms, and the kept terms."""

    def __init__(self, sources: list[tuple[str, int]], terms: int) -> None:
        self.sources = [s for s, _ in sorted(sources)]
        self.totals = np.array([n for _, n in sorted(sources)], np.int64)
        self.terms = terms

    def blocks(self, rows: pa.Table) -> Iterator[tuple[list[str], np.ndarray]]:
        """Terms with a matrix of their counts by source, for a bounded number of cells."""
        step = max(1, CELLS // len(self.sources))
        place = pa.array(self.sources, pa.string())
        for at in range(0, rows.num_rows, step):
            part = rows.slice(at, step).combine_chunks()
            sources, counts = part["sources"].combine_chunks(), part["counts"].combine_chunks()
            matrix = np.zeros((part.num_rows, len(self.sources)), np.int64)
            matrix[pc.list_parent_indices(sources).to_numpy(),
                   pc.index_in(sources.flatten(), place).to_numpy()] = counts.flatten().to_numpy()
            yield part["term"].to_pylist(), matrix


def languages(terms: DataFrame) -> dict[str, Language]:
    """What the shares of each source depend on: one row per language and source."""
    found = (terms.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
             .groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("n")).collect())
    kept = dict(terms.groupBy("lang").agg(F.count_if(F.col("term") != "")).collect())
    sources = defaultdict(list)
    for row in found:
        sources[row.lang].append((row.source, row.n))
    return {lang: Language(own, kept[lang]) for lang, own in sources.items()}


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        for lang in rows["lang"].unique():
            yield lang.as_py(), rows.filter(pc.equal(rows["lang"], lang))


def source_pairs(terms: DataFrame, known: dict[str, Language]) -> DataFrame:
    """``(lang, source, item, value)``: the divergence of each source from each other one.

    Two sources that both lack a term differ by the same amount for each such term.  So a
    task adds corrections to that amount for the terms that either has, and hands on one sum
    for each two sources, as many as the result has rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, rows in _by_language(batches):
            own = known[lang]
            size = len(own.sources)
            total = sums.setdefault(lang, np.zeros((size, size), np.int64))
            rows = rows.filter(pc.not_equal(rows["term"], ""))
            if not rows.num_rows:
                continue
            none = shares(np.zeros(size, np.int64), own.totals, own.terms)
            base = divergence(none[:, None], none[None, :])
            total += rows.num_rows * base
            for _, counts in own.blocks(rows):
                share = shares(counts, own.totals, own.terms)
                for k in range(size):
                    having = counts[:, k] > 0
                    p, others, lacking = share[having, k], share[having], counts[having] == 0
                    total[k] += (divergence(p[:, None], others) - base[k]).sum(0)
                    total[:, k] += ((divergence(none, p[:, None]) - base[:, k]) * lacking).sum(0)
        for lang, total in sums.items():
            names, size = np.array(known[lang].sources, object), len(total)
            a, b = np.nonzero(~np.eye(size, dtype=bool))
            yield pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "source": pa.array(names[a], pa.string()),
                                   "item": pa.array(names[b], pa.string()), "value": pa.array(total[a, b])})

    sums = map_partitions(terms, run, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(terms: DataFrame, known: dict[str, Language], top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, item, value)``: the ``top`` terms by which a source exceeds its language."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            own = known[lang]
            for names, counts in own.blocks(rows.filter(pc.not_equal(rows["term"], ""))):
                p = shares(counts, own.totals, own.terms)
                q = shares(counts.sum(1), own.totals.sum(), own.terms)[:, None]
                term, source = np.nonzero((counts > 0) & (p > q))
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(term), pa.string()),
                    "source": pa.array(np.array(own.sources, object)[source], pa.string()),
                    "item": pa.array(np.array(names, object)[term], pa.string()),
                    "value": pa.array(divergence(p, q)[term, source])})

    found = map_partitions(terms, run, "lang string, source string, item string, value long")
    return _ranked(found).where(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def divergences(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` of all sources in ``docs``.

    Part ``pair`` compares a source with each other source of its language, part ``term`` lists
    the terms it uses most beyond its language.  Nulls count as empty; repeated rows count
    each time.  The driver holds one number per source, far fewer than the pairs in the result.
    """
    terms = stored(frequencies(docs, least), "frequencies")
    known = languages(terms)
    pairs = _ranked(source_pairs(terms, known)).withColumn("part", F.lit("pair"))
    best = telling_terms(terms, known, top).withColumn("part", F.lit("term"))
    return pairs.unionByName(best).select("lang", "source", "part", "item", "value", "rank")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the sources of the documents table."""
    return divergences(table(spark, data_dir, "documents", "lang", "source", "text"))
