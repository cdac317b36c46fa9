"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes what a
stage keeps before the next one reads it.  All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import decontaminate, mixing, ngram_join, sharding, toxicity
from tickwatch.llm.common import stored, table
from tickwatch.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the labelled ones.

    Labels that do not tell toxic texts from others leave all documents in place.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, 12_000))
    if not model.weights:
        return docs
    return toxicity.score(docs.select(F.struct("*").alias("row"), "text"), model).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies, null ids last.

    Ids can be null or repeated, so rows get a key of their own, which is stored with them.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row")), "keyed")
    groups = ngram_join.similar_text_groups(rows.select(F.col("_row").alias("doc_id"), "doc.text"), words=5, same=80, of=100)
    groups = stored(groups.select(F.col("doc_id").alias("_row"), "component_id"), "row-groups")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc.text"), "_row")
    first = (rows.select("_row", order.alias("place")).join(groups, "_row")
             .groupBy("component_id").agg(F.min("place").alias("place")).select("place._row"))
    copies = groups.select("_row").join(first, "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.without_benchmark(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document; the shards are nearly equal in bytes."""
    return sharding.in_shards(docs, sharding.slot_map(docs, 8, run_dir(spark, "slot-map")))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("benchmark decontamination", drop_benchmark_leaks), ("source mixing", mix_sources),
          ("sharding", shard)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are stored for the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
