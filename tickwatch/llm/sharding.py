"""Deal documents into shards of nearly equal bytes through fixed virtual slots.

A document's id decides its virtual slot for good; a small map says which shard holds each
slot.  Shards are rebalanced by moving slots in a new version of that map, so only the
documents of moved slots change place.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.common import table
from tickwatch.session import run_dir
from tickwatch.sources.storage import filesystem

SLOTS = 4096
MAP_SCHEMA = "virtual_slot int, shard int, bytes long, n long"


def virtual_slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)).cast("int")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none if null), plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_map(sizes: dict[int, int], shards: int, held: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of each virtual slot, with shards of nearly equal bytes.

    Without ``held`` the largest slots are dealt first, each to the emptiest shard.  With an
    earlier map, slots stay where they are but for those that must leave an overfull or
    closed shard.
    """
    held = held or {}
    fair = sum(sizes.values()) / shards
    load, place, free = [0] * shards, {}, []
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        shard = held.get(slot, shards)
        if shard < shards and load[shard] + sizes[slot] <= fair:
            load[shard] += sizes[slot]
            place[slot] = shard
        else:
            free.append(slot)
    heap = [(n, k) for k, n in enumerate(load)]
    heapq.heapify(heap)
    for slot in free:
        n, shard = heapq.heappop(heap)
        place[slot] = shard
        heapq.heappush(heap, (n + sizes[slot], shard))
    return place


def map_version(spark: SparkSession, root: str) -> int | None:
    """Newest version of the slot map in folder ``root``, if there is one."""
    fs, path, _ = filesystem(spark, root)
    if not fs.exists(path):
        return None
    found = [s.getPath().getName() for s in fs.listStatus(path)]
    done = [int(x.split("=")[1]) for x in found if x.startswith("version=")
            and fs.exists(filesystem(spark, f"{root}/{x}/_SUCCESS")[1])]
    return max(done, default=None)


def slot_map(docs: DataFrame, shards: int, root: str) -> DataFrame:
    """Write the next version of the slot map for these documents, and return it.

    The first version is balanced afresh, later ones edit the version before.  A version is
    never changed once written.  One row per virtual slot, ``SLOTS`` at most, passes
    through the driver.
    """
    spark = docs.sparkSession
    sums = (docs.select(virtual_slot(F.col("doc_id")).alias("virtual_slot"), text_bytes(F.col("text")).alias("size"))
            .groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect())
    last = map_version(spark, root)
    held = None
    if last is not None:
        held = {r[0]: r[1] for r in spark.read.schema(MAP_SCHEMA).parquet(f"{root}/version={last}").collect()}
    place = balanced_map({r[0]: r[1] for r in sums}, shards, held)
    rows = sorted((r[0], place[r[0]], r[1], r[2]) for r in sums)
    path = f"{root}/version={0 if last is None else last + 1}"
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.schema(MAP_SCHEMA).parquet(path)


def in_shards(docs: DataFrame, slots: DataFrame) -> DataFrame:
    """``docs`` with the columns ``virtual_slot`` and ``shard``, without a shuffle.

    Columns of these names are replaced.  Rows with a null id share one slot.
    """
    return (docs.drop("shard").withColumn("virtual_slot", virtual_slot(F.col("doc_id")))
            .join(F.broadcast(slots.select("virtual_slot", "shard")), "virtual_slot", "left"))


def numbered(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Number the rows of each shard without gaps from 0, as column ``slot``.

    Rows are ordered within their virtual slot only, which begins where the slots before it
    in its shard end, so no task sorts a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slots.select("virtual_slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("_row", F.row_number().over(own)).join(F.broadcast(first), "virtual_slot")
            .withColumn("slot", (F.col("_first") + F.col("_row") - 1).cast("long")).drop("_first", "_row"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place of every document; sizes of the shards are nearly equal."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    slots = slot_map(docs, shards, run_dir(spark, "slot-map"))
    rows = docs.select("doc_id", text_bytes(F.col("text")).alias("size"),
                       F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return numbered(in_shards(rows, slots), slots).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
