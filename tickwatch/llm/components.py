"""Connected components of a large set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.common import stored


def spanning_links(ids: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Links ``(id, root)`` that connect what a symmetric matrix of a few rows connects."""
    left, links = near.any(0), []
    for start in range(len(ids)):
        if not left[start]:
            continue
        left[start], edge = False, np.arange(len(ids)) == start
        while edge.any():
            edge = near[edge].any(0) & left
            left &= ~edge
            links += [(int(i), int(ids[start])) for i in ids[edge]]
    return links


def _stars(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Relink the neighbours of each node to the smallest id that the node can see.

    With ``keep_larger`` every node hands its minimum to its larger neighbours, otherwise
    a node and its smaller neighbours are hung below that minimum.
    """
    pairs = links.select("a", "b")
    if keep_larger:
        pairs = pairs.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = (pairs.groupBy("a").agg(F.min("b").alias("low"))
              .select(F.col("a").alias("node"), F.least("a", "low").alias("low")))
    seen = pairs.join(lowest, F.col("a") == F.col("node"))
    if keep_larger:
        out = seen.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                         F.col("low").alias("b"))
    else:
        out = (seen.select(F.col("b").alias("a"), F.col("low").alias("b"))
               .union(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))))
    return out.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    The component is its smallest node id.  Large and small stars alternate until the
    links stop changing, which takes about as many turns as the logarithm of the longest
    chain.  Links are spread by node and hot nodes split by adaptive joins.  Links with a
    null end and links to itself are ignored.
    """
    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b and a is not null and b is not null").distinct(), "links")
    before = None
    while True:
        mark = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                                 F.bit_xor(F.xxhash64("b", "a"))).first())
        if mark == before or mark[0] == 0:
            break
        before = mark
        current = stored(_stars(_stars(current, True), False), "links")
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
