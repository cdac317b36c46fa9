"""Labelled rows for fitting a classifier, and measures of its quality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold, dealt by the CRC-32 of the id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``(text, label)`` of about ``limit`` labelled documents at most, the same on each run.

    ``labels`` has ``(doc_id, label)``; null labels and ids are left out.  The labels kept
    are bounded by ``limit``, so they are sent to the documents instead of shuffling texts.
    """
    known = labels.where("label is not null and doc_id is not null").select("doc_id", "label")
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def ranking_quality(labels: np.ndarray, scores: np.ndarray) -> float:
    """Chance that a row of label 1 scores above one of label 0; ties count half."""
    _, place, count = np.unique(scores, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[place]
    ones = labels.sum()
    return float((rank[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones)))
