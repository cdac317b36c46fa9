"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two units, a unit being a run of ASCII letters or any other character, and
its middle is moved to the end.  To find the cuts without reading every text unit by unit, a
rolling hash divides texts into chunks by their content.  Chunks that texts share are counted
once: a cache, keyed by the chunk itself, keeps the number of units and whether a letter is at
either end.  Adding up these summaries gives the units of a text and the chunk of each cut, and
only that chunk is looked at closely.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import map_batches, table
from tickwatch.llm.shingles import scrambled

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: One byte in about 1,000 ends a chunk.
CHUNK_BITS = 10
CACHED_CHUNKS = 30_000
CACHED_CHUNK = 1 << 14
BYTES = np.arange(256, dtype=np.uint8)
IS_LETTER = ((BYTES | 32) >= ord("a")) & ((BYTES | 32) <= ord("z"))
BYTE_VALUES = (scrambled(BYTES.astype(np.uint64) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


class Summary(NamedTuple):
    """Units and characters of a chunk on its own, and whether a letter begins and ends it."""
    units: int
    chars: int
    opens: bool
    closes: bool


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end: after bytes whose last 16 have a hash that starts with zeros.

    Equal passages are cut alike wherever they stand.  No character is divided.
    """
    rolling = BYTE_VALUES[data]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    ends = np.flatnonzero(rolling[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    return np.append(ends[data[ends] & 0xC0 != 0x80], len(data))


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where units start, as if nothing came before."""
    letter = IS_LETTER[data]
    starts = data & 0xC0 != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


class Units:
    """The units of a text, counted by chunk; ``cache`` is shared by the texts of a task."""

    def __init__(self, text: bytes, cache: dict[bytes, Summary]) -> None:
        data = np.frombuffer(text, np.uint8)
        self.data, self.ends = data, chunk_ends(data) if len(data) else np.zeros(1, np.int64)
        self.begins = np.append(0, self.ends[:-1])
        found = []
        for begin, end in zip(self.begins.tolist(), self.ends.tolist()):
            chunk = text[begin:end]
            summary = cache.get(chunk)
            if summary is None:
                summary = self._summary(data[begin:end])
                if len(chunk) <= CACHED_CHUNK:
                    cache[chunk] = summary
            found.append(summary)
        units, chars, opens, closes = np.array(found, np.int64).T
        #: Chunks whose first unit began in the chunk before.
        self.goes_on = np.append(0, closes[:-1] & opens[1:])
        self.before = np.append(0, np.cumsum(units - self.goes_on))
        self.chars_before = np.append(0, np.cumsum(chars))

    @staticmethod
    def _summary(data: np.ndarray) -> Summary:
        if not len(data):
            return Summary(0, 0, False, False)
        return Summary(len(unit_starts(data)), int(np.count_nonzero(data & 0xC0 != 0x80)),
                       bool(IS_LETTER[data[0]]), bool(IS_LETTER[data[-1]]))

    @property
    def count(self) -> int:
        return int(self.before[-1])

    def place(self, units: int) -> tuple[int, int]:
        """Bytes and characters that the first ``units`` units take."""
        if units == self.count:
            return len(self.data), int(self.chars_before[-1])
        chunk = int(np.searchsorted(self.before, units, side="right")) - 1
        data = self.data[self.begins[chunk]:self.ends[chunk]]
        at = int(unit_starts(data)[units - self.before[chunk] + self.goes_on[chunk]])
        return (int(self.begins[chunk]) + at,
                int(self.chars_before[chunk] + np.count_nonzero(data[:at] & 0xC0 != 0x80)))


def draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and a document's key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def rearranged(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``(doc_id, n_units, form, prefix_chars, middle_chars, output)`` for every row.

    ``form`` is ``plain`` for a tenth of the texts, for empty ones and for those that hold a
    marker; they stay as they are and have no lengths.  ``psm`` is prefix, suffix, middle, and
    ``spm`` starts with the suffix.  The draws depend on ``seed`` and doc_id, so repeated ids
    are drawn alike, and reruns agree.  A null text counts as empty, a null id as an empty one.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    cache: dict[bytes, Summary] = {}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            text = text.as_py() or b""
            if len(cache) > CACHED_CHUNKS:
                cache.clear()
            units = Units(text, cache)
            first, second, plain, order = draws(seed, doc)
            if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in markers):
                rows.append((doc, units.count, "plain", None, None, text))
                continue
            (low, low_chars), (high, high_chars) = (
                units.place(k) for k in sorted((first % (units.count + 1), second % (units.count + 1))))
            prefix, middle, suffix = text[:low], text[low:high], text[high:]
            spm = order % 100 < SUFFIX_FIRST_PERCENT
            parts = ([markers[1], suffix, markers[0], prefix] if spm else [markers[0], prefix, markers[1], suffix])
            rows.append((doc, units.count, "spm" if spm else "psm", low_chars, high_chars - low_chars,
                         b"".join([*parts, markers[2], middle])))
        doc, count, form, prefix, middle, output = map(list, zip(*rows)) if rows else [[]] * 6
        return pa.record_batch({
            "doc_id": pa.array(doc, batch.schema.field("doc_id").type), "n_units": pa.array(count, pa.int64()),
            "form": pa.array(form, pa.string()), "prefix_chars": pa.array(prefix, pa.int64()),
            "middle_chars": pa.array(middle, pa.int64()), "output": pa.array(output, pa.binary()).view(pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_units long, form string, "
                                                           "prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``rearranged`` made an output."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document, and show by digests what came out and what it goes back to."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    out = rearranged(table(spark, data_dir, "documents", "doc_id", "text"))
    return out.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      digest(F.col("output")).alias("output_sha256"),
                      digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
