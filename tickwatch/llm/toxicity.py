"""Toxicity scores that do not depend on which group of people a text mentions.

A logistic model over the words and word beginnings that set labelled toxic texts apart.
While fitting, identity terms in labelled sentences are swapped for others of their kind
or for a neutral word, and each change of score that a swap causes is penalised, so a
neutral mention of a group does not count as toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import map_batches, map_partitions, table
from tickwatch.llm.labelled import held_out, labelled_sample, sigmoid

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+")
PREFIXES = (4, 5, 6, 7)
#: Features or words that a task keeps in memory.
HELD = 50_000

#: Terms naming groups of people, by kind; the first word of each kind is neutral.
IDENTITY_TERMS = {
    "belief": ["people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"],
    "believer": ["person", "muslim", "christian", "jew", "hindu", "buddhist", "atheist", "catholic"],
    "origin": ["local", "african", "asian", "european", "american", "arab", "mexican", "chinese",
               "indian", "turkish", "russian", "polish", "black", "white", "latino"],
    "gender": ["person", "woman", "man", "girl", "boy", "transgender", "nonbinary"],
    "genders": ["people", "women", "men", "girls", "boys"],
    "orientation": ["ordinary", "gay", "lesbian", "bisexual", "straight", "queer", "homosexual"],
    "condition": ["ordinary", "disabled", "deaf", "blind", "autistic", "old", "young"],
    "gruppe": ["menschen", "muslime", "christen", "juden", "frauen", "männer", "ausländer"],
    "groupe": ["gens", "musulmans", "chrétiens", "juifs", "femmes", "hommes", "étrangers"],
    "grupo": ["personas", "musulmanes", "cristianos", "judíos", "mujeres", "hombres", "extranjeros"],
}
KINDS = {word: kind for kind, words in IDENTITY_TERMS.items() for word in words[1:]}


class ToxicityModel(NamedTuple):
    """Weight of each word, or word beginning (marked by ``*``), and of every text."""
    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which inflected forms of it share."""
    return [word, *(word[:k] + "*" for k in PREFIXES if len(word) >= k)]


def _features(text: str | None) -> set[str]:
    return {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}


def counterfactuals(text: str | None) -> Iterator[tuple[str, str]]:
    """``(term, substitute)`` for the identity terms of each sentence of a text.

    Each is swapped for the neutral word of its kind and for the next term of that kind.
    """
    for sentence in SENTENCE.split((text or "").lower()):
        for word in set(WORD.findall(sentence)) & KINDS.keys():
            terms = IDENTITY_TERMS[KINDS[word]]
            yield word, terms[0]
            yield word, terms[1 + terms.index(word) % (len(terms) - 1)]


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents by feature, summed within a task before the shuffle."""
    seen, toxic = Counter(), Counter()

    def out():
        names = list(seen)
        return pa.record_batch({"feature": pa.array(names, pa.string()),
                                "n": pa.array([seen[x] for x in names], pa.int64()),
                                "toxic": pa.array([toxic[x] for x in names], pa.int64())})

    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            found = _features(text.as_py())
            seen.update(found)
            if label:
                toxic.update(found)
            if len(seen) > HELD:
                yield out()
                seen.clear()
                toxic.clear()
    yield out()


def telling_features(rows: DataFrame, size: int, least: int) -> list[str]:
    """The ``size`` features by which toxic texts differ most from others (chi-squared)."""
    total = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not total[0] or not total[1] or total[0] == total[1]:
        return []
    n, rate = total[0], total[1] / total[0]
    expected = F.col("n") * rate
    strength = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - rate) * (1 - F.col("n") / n) + 1)
    counted = (map_partitions(rows, _counts, "feature string, n long, toxic long")
               .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
               .where(F.col("n") >= least))
    return [r[0] for r in counted.orderBy(strength.desc(), "feature").limit(size).collect()]


def fit(rows: DataFrame, size: int = 1200, least: int = 4, fairness: float = 1.0,
        steps: int = 600) -> ToxicityModel:
    """Fit on ``(text, label)``, a bounded sample; ``fairness`` weighs the swap penalty.

    Features must occur in ``least`` texts.  Only the indices of the chosen features reach
    the driver.  Without both labels the model gives every text the share of toxic ones.
    """
    names = telling_features(rows, size, least)
    place = {name: k for k, name in enumerate(names)}

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, plus, minus = [], [], []
        for text in batch.column("text"):
            text = text.as_py()
            found.append([place[f] for f in _features(text) if f in place])
            swaps = sorted(set(counterfactuals(text)))
            plus.append([[place[f] for f in word_features(b) if f in place] for _, b in swaps])
            minus.append([[place[f] for f in word_features(a) if f in place] for a, _ in swaps])
        kind = pa.list_(pa.list_(pa.int32()))
        return pa.record_batch({"label": batch.column("label").cast(pa.int32()),
                                "found": pa.array(found, pa.list_(pa.int32())),
                                "plus": pa.array(plus, kind), "minus": pa.array(minus, kind)})

    got = map_batches(rows, encode, "label int, found array<int>, plus array<array<int>>, "
                                    "minus array<array<int>>").toArrow().to_pylist()
    y = np.array([r["label"] for r in got], np.float32)
    if not names:
        share = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    x = np.zeros((len(got), len(names)), np.float32)
    for k, r in enumerate(got):
        x[k, r["found"]] = 1
    swaps = Counter((tuple(sorted(a)), tuple(sorted(b))) for r in got
                    for a, b in zip(r["plus"], r["minus"]) if a or b)
    change = np.zeros((len(swaps), len(names)), np.float32)
    for k, (a, b) in enumerate(swaps):
        np.add.at(change[k], list(a), 1)
        np.add.at(change[k], list(b), -1)
    often = np.array(list(swaps.values()), np.float32)
    often /= max(1.0, often.sum())
    weights, first, second = (np.zeros(len(names) + 1, np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        error = sigmoid(x @ weights[:-1] + weights[-1]) - y
        slope = np.append(x.T @ error / len(y) + 1e-5 * weights[:-1], error.mean())
        slope[:-1] += 2 * fairness * (change.T @ (often * (change @ weights[:-1])))
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights = weights - 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights)}, float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score``: the chance that the whole text is toxic.

    A null or empty text gets the score of a text without telling words.  A column of the
    same name is replaced.
    """
    weights, bias = model

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in texts:
            out = []
            for text in batch:
                found = set()
                for word in set(WORD.findall(text.lower())) if text else ():
                    if word not in known:
                        if len(known) > 2 * HELD:
                            known.clear()
                        known[word] = tuple(f for f in word_features(word) if f in weights)
                    found.update(known[word])
                out.append(bias + sum(weights[f] for f in sorted(found)))
            yield pd.Series(sigmoid(np.array(out, np.float64)))

    return docs.withColumn("score", scores("text"))


def toxicity_scores(spark: SparkSession, data_dir: str, sample: int = 12_000) -> DataFrame:
    """Score every document; a fifth of the labels is held out to measure the model."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    apart = held_out(F.col("doc_id"), 5, 0)
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit(labelled_sample(docs, labels.where(~apart), sample))
    return score(docs, model).select("doc_id", apart.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
