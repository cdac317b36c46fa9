"""Write the token ids of a corpus to compressed files, and read them from any place.

Documents are sorted by id and cut into shards of about a million token ids.  Each shard is
compressed by a grammar: pairs of ids that occur often are replaced by a new id, and so on with
the shorter row of ids (Re-Pair).  The number of ids that each new one stands for is stored
with the rules, so a reader finds any place and expands only what lies there.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwatch.llm.common import map_partitions, table
from tickwatch.session import run_dir

END_ID = 2
SHARD_IDS = 1 << 20
#: A rule must replace so many pairs, and a pass over the ids this share of them.
LEAST_PAIRS = 8
LEAST_GAIN = 0.02
HASH_BITS = 20
CACHED_WORDS = 300_000
#: Control characters that Python takes for white space and tokenizers do not.
ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Latin letters whose lower case is one letter too.
LATIN = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)
LATIN_WORD = re.compile(f"[{LATIN}]+")

#: One row per shard.  ``before`` counts the ids of earlier shards of the same part; new ids
#: start at ``first_rule``; ``rules``, ``lengths`` and ``body`` hold little-endian 32-bit numbers.
SCHEMA = ("part int, before long, n_ids long, doc_id array<{kind}>, n_tokens array<long>, "
          "first_rule int, rules binary, lengths binary, body binary")


class Grammar(NamedTuple):
    """``body`` with ids from ``first`` on standing for the pairs in ``rules``.

    ``lengths`` has the number of plain ids that each of them expands to.
    """
    first: int
    rules: np.ndarray
    lengths: np.ndarray
    body: np.ndarray

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """How many plain ids each of ``ids`` stands for."""
        out = np.ones(len(ids), np.int64)
        made = ids >= self.first
        out[made] = self.lengths[ids[made] - self.first]
        return out


def _best_pairs(body: np.ndarray) -> np.ndarray:
    """Places of pairs that occur more often than the pairs they overlap with.

    Pairs are counted by a hash, which also settles ties.  In a row of equal ids every second
    place counts.
    """
    mark = (body[:-1] * np.uint32(0x9E3779B1) ^ body[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS)
    rank = np.bincount(mark, minlength=1 << HASH_BITS)[mark]
    often = rank >= LEAST_PAIRS
    rank = rank << HASH_BITS | mark
    begins = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    value = np.concatenate([[-1], rank[begins], [-1]])
    best = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:]) & often[begins]
    sizes = np.diff(np.append(begins, len(rank)))
    if len(begins) == len(rank):
        return np.flatnonzero(best)
    inside = np.arange(len(rank)) - np.repeat(begins, sizes)
    return np.flatnonzero(np.repeat(best, sizes) & (inside % 2 == 0))


def compress(ids: np.ndarray, first: int) -> Grammar:
    """A grammar for ``ids``, which are all below ``first``."""
    grammar = Grammar(first, np.empty((0, 2), np.uint32), np.empty(0, np.uint32), ids.astype(np.uint32))
    while len(grammar.body) > LEAST_PAIRS:
        body = grammar.body
        at = _best_pairs(body)
        pairs, which, count = np.unique(body[at].astype(np.uint64) << np.uint64(32) | body[at + 1],
                                        return_inverse=True, return_counts=True)
        kept = count >= LEAST_PAIRS
        if count[kept].sum() < max(1, LEAST_GAIN * len(body)):
            break
        rules = np.stack([pairs[kept] >> np.uint64(32), pairs[kept] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        lengths = grammar.sizes(rules[:, 0]) + grammar.sizes(rules[:, 1])
        number = (first + len(grammar.rules) + np.cumsum(kept) - 1).astype(np.uint32)
        at, which = at[kept[which]], which[kept[which]]
        body[at] = number[which]
        stays = np.ones(len(body), bool)
        stays[at + 1] = False
        grammar = Grammar(first, np.vstack([grammar.rules, rules]),
                          np.append(grammar.lengths, lengths.astype(np.uint32)), body[stays])
    return grammar


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The plain ids from ``start`` to ``stop``; only rules that reach into them are expanded."""
    out, skipped = grammar.body, 0
    if start or stop is not None:
        ends = np.cumsum(grammar.sizes(out))
        low = int(np.searchsorted(ends, start, side="right"))
        high = len(out) if stop is None else int(np.searchsorted(ends, stop)) + 1
        out, skipped = out[low:high], int(ends[low - 1]) if low else 0
    while (made := out >= grammar.first).any():
        place = np.arange(len(out)) + np.cumsum(made) - made
        wider = np.empty(len(out) + np.count_nonzero(made), np.uint32)
        wider[place] = out
        pair = grammar.rules[out[made] - grammar.first]
        wider[place[made]], wider[place[made] + 1] = pair[:, 0], pair[:, 1]
        out = wider
    return out[start - skipped:None if stop is None else stop - skipped]


class Encoder(dict):
    """Ids of words, as little-endian 32-bit numbers, and of texts made of them.

    The tokenizer must drop white space, so that no token spans it: each word is then encoded
    once and remembered.  A word of Latin letters is one piece for the tokenizer's model, which
    is put together from the forms in which the model gets each letter.
    """

    def __init__(self, tokenizer: str) -> None:
        self.rules = Tokenizer.from_str(tokenizer)
        self.model = self.rules.model
        self.forms = {ord(c): self.rules.pre_tokenizer.pre_tokenize_str(c.lower())[0][0] for c in LATIN}

    def whole(self, text: str) -> bytes:
        ids = self.rules.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,;:!?")
        if not LATIN_WORD.fullmatch(letters):
            ids = self.whole(word)
        elif letters == word:
            own = self.model.tokenize(word.translate(self.forms))
            ids = struct.pack(f"<{len(own)}I", *[token.id for token in own])
        else:
            ids = self[letters] + self[word[len(letters):]]
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if ODD_SPACE.search(text):
            return self.whole(text)
        if len(self) > 2 * CACHED_WORDS:  # common words came early, so the first ones stay
            for word in list(self)[CACHED_WORDS:]:
                del self[word]
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder for the content of a tokenizer file; a worker keeps it for its next task."""
    return Encoder(tokenizer)


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of whole texts, each followed by ``end_id``, in the order of doc_id.

    ``tokenizer`` is the content of a tokenizer file.  Null texts count as empty.  Null ids come
    first, and rows of one id follow each other in an order that is the same on each run.
    A lost task writes its files anew; readers see all files or none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        end, first = struct.pack("<I", end_id), words.rules.get_vocab_size()
        part, before = TaskContext.get().partitionId(), 0
        ids, parts, counts, held = [], [], [], 0

        def shard(id_kind: pa.DataType) -> pa.RecordBatch:
            packed = compress(np.frombuffer(b"".join(parts), "<u4"), max(first, end_id + 1))
            row = {"part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()),
                   "n_ids": pa.array([held], pa.int64()), "doc_id": pa.array([ids], pa.list_(id_kind)),
                   "n_tokens": pa.array([counts], pa.list_(pa.int64())), "first_rule": pa.array([packed.first], pa.int32())}
            return pa.record_batch(row | {name: pa.array([getattr(packed, name).astype("<u4").tobytes()], pa.binary())
                                          for name in ("rules", "lengths", "body")})

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = words.encode(text.as_py() or "") + end
                ids.append(doc)
                parts.append(own)
                counts.append(len(own) // 4)
                held += counts[-1]
                if held >= SHARD_IDS:
                    yield shard(batch.schema.field("doc_id").type)
                    before, held = before + held, 0
                    ids, parts, counts = [], [], []
        if ids:
            yield shard(batch.schema.field("doc_id").type)

    order = ["doc_id", "same_id"]
    rows = (docs.select("doc_id", "text", F.xxhash64("text").alias("same_id"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    map_partitions(rows, shards, SCHEMA.format(kind=kind)).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit numbers.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_id"].dataType.elementType.simpleString()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                rules, lengths, body = (np.frombuffer(row[x].as_py(), "<u4") for x in ("rules", "lengths", "body"))
                ids = expand(Grammar(row["first_rule"].as_py(), rules.reshape(-1, 2), lengths, body)).tobytes()
                ends = np.cumsum(row["n_tokens"].values.to_numpy())
                starts = np.append(0, ends[:-1])
                yield pa.record_batch({
                    "part": pa.array(np.full(len(ends), row["part"].as_py(), np.int32)),
                    "doc_id": row["doc_id"].values, "start": pa.array(starts + row["before"].as_py()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})

    found = map_partitions(files.drop("n_ids"), documents, f"part int, doc_id {kind}, start long, ids binary")
    # One row per written part, however many documents there are, so it can go to every task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")))
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "ids")


def document_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents, and give place, number and checksum of those read back.

    ``tokenizer`` is the path of a tokenizer file; it defaults to one in ``TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as rules:
        content = rules.read()
    path = run_dir(spark, "token-ids")
    write_ids(table(spark, data_dir, "documents", "doc_id", "text"), content, path)
    return read_ids(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
