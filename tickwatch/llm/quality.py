"""Text quality learned from preferences: pairs in which one text is better than another.

A Bradley-Terry model gives each text a strength, linear in measures of its form, so that
the odds of winning a pair follow the difference of strengths.  It is fitted by logistic
loss on the differences of the measures, and cut at a quantile of the strengths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import map_batches, map_partitions, stored, table
from tickwatch.llm.labelled import held_out, sigmoid

SYMBOLS = re.compile(rb"[#$%&*|<>{}\[\]\\^_~=+@/]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
STOPS = re.compile(rb"[.!?,;:]")
DIGITS = re.compile(rb"[0-9]")
ACCEPT = 0.7
#: Labelled texts that a task pairs on average.
PAIRED_AT_ONCE = 20_000


class QualityModel(NamedTuple):
    """Weights of the scaled measures and the strength at which a text is accepted."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float


def measures(text: str | None) -> np.ndarray:
    """Measures of the form of a whole text; all zero when it has no words."""
    words = text.split() if text else []
    if not words:
        return np.zeros(16)
    raw, n = text.encode("utf-8", "surrogatepass"), len(words)
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    letters = max(1, len(text))
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    triples = len(set(zip(words, words[1:], words[2:])))
    return np.array([
        1.0, np.log1p(n), len(text) / n, len(counts) / n, max(counts.values()) / n, repeated / n,
        len(CAPITALS.findall(text)) / letters, len(SYMBOLS.findall(raw)) / letters,
        len(STOPS.findall(raw)) / letters, len(DIGITS.findall(raw)) / letters,
        raw.count(b"!") / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        sum(w[-1] in ".!?" for w in counts) / len(counts), sum(w.isupper() for w in counts) / len(counts),
        1 - triples / (n - 2) if n > 2 else 0.0])


def _expanded(x: np.ndarray) -> np.ndarray:
    """Scaled measures with squares and large deviations, as both extremes can be bad."""
    x = np.clip(x, -8, 8)
    return np.hstack([x, x ** 2, np.maximum(x - 1, 0), np.maximum(-x - 1, 0)])


def strengths(x: np.ndarray, model: QualityModel) -> np.ndarray:
    return _expanded((x - model.centre) / model.scale) @ model.weights


def with_measures(rows: DataFrame) -> DataFrame:
    """``rows`` with the measures of their texts in a column ``measures``."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measures)

    return rows.withColumn("measures", measured("text"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, 16)


def _total(rows: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of what ``sums`` gives for each batch; a task sends one row of sums to the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sums(batch) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.record_batch({"total": pa.array([total.tolist()], pa.list_(pa.float64()))})

    return np.sum([r.total for r in map_partitions(rows, run, "total array<double>").collect()], axis=0)


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each text of a task's more frequent label with one of the other, taken in turn."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    x = np.vstack([_matrix(b.column("measures")) for b in batches])
    y = np.concatenate([b.column("label").to_numpy() for b in batches])
    better, worse = x[y == 1], x[y == 0]
    if len(better) and len(worse):
        turn = np.arange(max(len(better), len(worse)))
        sides = {"better": better[turn % len(better)], "worse": worse[turn % len(worse)]}
        yield pa.record_batch({k: pa.array(list(v), pa.list_(pa.float64())) for k, v in sides.items()})


def fit_preferences(rows: DataFrame, steps: int = 25) -> QualityModel:
    """Fit on all rows of ``(measures, label)``; label 1 is better than label 0.

    Tasks pair the texts and sum the slopes of the loss; only such sums reach the driver.
    The threshold is the quantile of all strengths that leaves out the share of worse rows.
    Without both labels every text is accepted.
    """
    n, good = rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if good in (0, n):
        return QualityModel(np.zeros(16), np.ones(16), np.zeros(64), 0.0)
    centre = _total(rows, lambda b: _matrix(b.column("measures")).sum(0)) / n
    spread = _total(rows, lambda b: ((_matrix(b.column("measures")) - centre) ** 2).sum(0)) / n
    model = QualityModel(centre, np.sqrt(spread) + 1e-6, np.zeros(64), 0.0)
    # Enough texts of the rarer label in every task that each text finds a partner.
    tasks = max(1, min(n // PAIRED_AT_ONCE, min(good, n - good) // 50))
    pairs = stored(map_partitions(rows.select("measures", F.col("label").cast("int").alias("label")).repartition(tasks),
                                  _pairs, "better array<double>, worse array<double>"), "preferences")
    count = pairs.count()

    def slopes(weights: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
        def run(batch: pa.RecordBatch) -> np.ndarray:
            win, lose = (_expanded((_matrix(batch.column(c)) - model.centre) / model.scale) for c in ("better", "worse"))
            gap = win - lose
            p = sigmoid(gap @ weights)
            return np.vstack([gap.T @ (p - 1), (gap * (p * (1 - p))[:, None]).T @ gap]).ravel()
        return run

    for _ in range(steps):  # Newton's method
        slope, *curve = _total(pairs, slopes(model.weights)).reshape(65, 64) / count
        step = np.linalg.solve(np.array(curve) + 1e-3 * np.eye(64), slope + 1e-3 * model.weights)
        model = model._replace(weights=model.weights - step)
        if np.abs(step).max() < 1e-6:
            break
    return model._replace(threshold=_quantile(rows, model, n - good))


def _quantile(rows: DataFrame, model: QualityModel, below: int) -> float:
    """The strength that ``below`` rows stay under, to a thousandth."""
    def steps(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.clip(strengths(_matrix(batch.column("measures")), model), -1000, 1000)
        return pa.record_batch({"step": pa.array(np.floor(found * 1000).astype(np.int64))})

    counted = map_batches(rows, steps, "step long").groupBy("step").count().orderBy("step").toArrow()
    place = np.searchsorted(np.cumsum(counted["count"].to_numpy()), below, side="right")
    return float(counted["step"][int(place)].as_py()) / 1000


def fit(rows: DataFrame) -> QualityModel:
    """Fit on all rows of ``(text, label)``; see ``fit_preferences``."""
    return fit_preferences(stored(with_measures(rows).select("measures", "label"), "measures"))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, which is ACCEPT at the threshold.

    Null and empty texts are scored as texts whose measures are all zero.
    """
    return score_measured(with_measures(docs), model).drop("measures")


def score_measured(rows: DataFrame, model: QualityModel) -> DataFrame:
    """As ``score``, for rows that have the measures of their texts."""
    shift = np.log(ACCEPT / (1 - ACCEPT)) - model.threshold

    @F.pandas_udf("double")
    def scores(found: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(strengths(np.array(found.tolist()).reshape(-1, 16), model) + shift))

    return rows.withColumn("score", scores("measures"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out to measure the model.

    Each text is measured once, for fitting and for its score.
    """
    docs = stored(with_measures(table(spark, data_dir, "documents", "doc_id", "text")).drop("text"), "measures")
    apart = held_out(F.col("doc_id"), 4, 2)
    labels = (table(spark, data_dir, "labels").where(~apart & F.col("quality").isNotNull())
              .select("doc_id", F.col("quality").alias("label")))
    model = fit_preferences(stored(docs.join(labels, "doc_id").select("measures", "label"), "labelled"))
    return score_measured(docs, model).select("doc_id", apart.alias("held_out"), "score",
                                              (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
