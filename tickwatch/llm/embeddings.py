"""Near-duplicate embeddings, found through randomly rotated one-bit codes.

A random rotation spreads every vector evenly over its components; their signs are the
code, and the share of the vector that the code captures is stored as its correction.  The
code times a rotated vector, divided by the correction, estimates the cosine without bias,
and the correction also bounds the error.  Only pairs whose bound reaches the threshold
are computed exactly, and no pair above it is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import map_batches, map_partitions, stored, table
from tickwatch.llm.components import components, spanning_links

BLOCK = 1024
EXACT_PAIRS = 50_000


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits and corrections of unit vectors (rows)."""
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


def estimated(codes: np.ndarray, corrections: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Estimated cosine of each coded vector (rows) with each unit vector (columns)."""
    size = unit.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (unit @ rotation(size)).astype(np.float32)
    return signs @ turned.T / (np.sqrt(size) * corrections[:, None])


def near(vectors: np.ndarray, codes: np.ndarray, corrections: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of rows have a cosine of ``least`` or more, in double precision."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    slack = np.sqrt(np.maximum(0, 1 - corrections ** 2)) / corrections * np.sqrt(1 - least ** 2)
    maybe = estimated(codes, corrections, unit) >= (least - slack - 1e-4)[:, None]
    left, right = np.nonzero(np.triu(maybe, 1))
    out = np.zeros(maybe.shape, bool)
    for k in range(0, len(left), EXACT_PAIRS):
        a, b = left[k:k + EXACT_PAIRS], right[k:k + EXACT_PAIRS]
        yes = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
        out[a[yes], b[yes]] = True
    return out | out.T


def _coded(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = [np.array(v, np.float64) for v in batch.column("vector").to_pylist()]
    codes, corrections = [], []
    for v in rows:
        c, a = encode((v / np.linalg.norm(v))[None])
        codes.append(c.tobytes())
        corrections.append(float(a[0]))
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(corrections, pa.float64())],
                                      names=[*batch.schema.names, "code", "correction"])


def _join_blocks(least: float):
    """Rows sorted by meeting of two blocks to links counted per vector and a forest of them."""
    def close(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        ids, block = (np.array([r[c] for r in rows]) for c in ("vec_id", "block"))
        hit = near(np.array([r["vector"] for r in rows]),
                   np.stack([np.frombuffer(r["code"], np.uint8) for r in rows]),
                   np.array([r["correction"] for r in rows]), least)
        hit &= ids[:, None] != ids[None, :]
        if (block != block[0]).any():
            hit &= block[:, None] != block[None, :]
        links = spanning_links(ids, hit)
        count = hit.sum(1)
        some = np.flatnonzero(count)
        yield pa.record_batch({
            "a": pa.array([*ids[some].tolist(), *(x for x, _ in links)], pa.int64()),
            "b": pa.array([*ids[some].tolist(), *(y for _, y in links)], pa.int64()),
            "n": pa.array([*count[some].tolist(), *[0] * len(links)], pa.int64())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["meeting"] != meeting:
                    yield from close(rows)
                    meeting, rows = row["meeting"], []
                rows.append(row)
        yield from close(rows)
    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links of cosine ``least`` or more between vectors of one label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Gives for each row ``vec_id``,
    ``n_links`` (other ids linked directly), ``component_id`` (the smallest id reachable)
    and ``kept`` (whether that is its own).  Vectors that are null, zero, or hold null or
    non-finite components, and those with a null label or id, link with nothing.  Every
    two blocks of a label meet in one task, so no task holds a whole label.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = rows.where("vec_id is not null and label is not null and vector is not null").where(finite)
    usable = usable.where((size > 0) & (size < float("inf")))
    coded = stored(map_batches(usable.withColumn("size", F.size("vector")), _coded,
                               usable.schema.simpleString()[7:-1] + ",size:int,code:binary,correction:double"), "codes")
    parts = coded.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (coded.join(parts, ["label", "size"]).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "vector", "code", "correction", "block",
                     F.xxhash64("label", "size", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))
             .repartition("meeting").sortWithinPartitions("meeting"))
    found = stored(map_partitions(dealt, _join_blocks(least), "a long, b long, n long"), "links")
    counts = found.groupBy("a").agg(F.sum("n").alias("n_links"))
    joined = (rows.select("vec_id").join(counts, F.col("vec_id") == F.col("a"), "left")
              .join(components(found.select("a", "b")), F.col("vec_id") == F.col("node"), "left"))
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all vectors of the embeddings table."""
    return near_vectors(table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
