"""Count word pieces of texts by greedy longest match, in one pass over their bytes.

The vocabulary is a trie.  Where no longer piece follows, a node's failure link leads to
where the match goes on after the pieces settled so far, whose number is stored with it.
So every byte is read once and no piece is ever built.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwatch.llm.common import map_partitions, table

CACHED_WORDS = 300_000


class Automaton(NamedTuple):
    """Steps by ``node * 256 + byte``; failure links (-1: none) and pieces popped there."""
    steps: dict[int, int]
    fail: list[int]
    popped: list[int]


def build(pieces: Iterable[bytes]) -> Automaton:
    steps: dict[int, int] = {}
    whole, ways = {0: False}, [(0, 0)]
    for piece in pieces:
        node = 0
        for byte in piece:
            key = node << 8 | byte
            if key not in steps:
                steps[key] = len(ways)
                ways.append((key, ways[node][1] + 1))
            node = steps[key]
        whole[node] = node > 0
    fail, popped = [-1] * len(ways), [0] * len(ways)
    for node in sorted(range(1, len(ways)), key=lambda n: ways[n][1]):
        parent, byte = ways[node][0] >> 8, ways[node][0] & 255
        if whole.get(node):
            fail[node], popped[node] = 0, 1
            continue
        after, count = fail[parent], popped[parent]
        while after >= 0 and (after << 8 | byte) not in steps:
            count += popped[after]
            after = fail[after]
        if after >= 0:
            fail[node], popped[node] = steps[after << 8 | byte], count
    return Automaton(steps, fail, popped)


def count_pieces(word: bytes, automaton: Automaton) -> int:
    """Pieces of a word; 1, for an unknown piece, if the vocabulary cannot spell it."""
    steps, fail, popped = automaton
    node = count = 0
    for byte in word:
        while (after := steps.get(node << 8 | byte)) is None:
            count += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        node = after
    while node > 0:
        count += popped[node]
        node = fail[node]
    return 1 if node < 0 else count


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``(doc_id, n_tokens, n_words)`` of whole texts.

    Words lie between ASCII white space and are matched with one space before them, which
    marks the pieces that begin a word.  A null or blank text has none.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = build(pieces), {}
        for batch in batches:
            tokens, words = [], []
            for text in batch.column("text").to_pylist():
                own = text.encode("utf-8", "surrogatepass").split() if text else []
                total = 0
                for word in own:
                    count = known.get(word)
                    if count is None:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        count = known[word] = count_pieces(b" " + word, automaton)
                    total += count
                tokens.append(total)
                words.append(len(own))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(tokens, pa.int64()),
                                   "n_words": pa.array(words, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_partitions(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_tokens long, n_words long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary defaults to one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts(table(spark, data_dir, "documents", "doc_id", "text"), read_pieces(path))
