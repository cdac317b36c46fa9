"""Structured Streaming jobs over the quote topics.

Results are defined by the data: a quote is differenced within its (code, 10-second arrival
bucket), whichever micro-batch brings it.  Each micro-batch appends its decoded messages to
a table kept by arrival hour, reads back every bucket it touched, and stores the prices,
anomalies and rejects of these whole buckets as their newest version.  So a bucket split
over two micro-batches, a message that lands hours late, a copy that lands again and a
replayed micro-batch all leave the same rows as one pass over all messages.  No watermark
is needed, and nothing stored is altered or deleted.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickwatch.operators import baselines as B
from tickwatch.operators import decode as DEC
from tickwatch.operators import detect as DET
from tickwatch.operators import returns as R
from tickwatch.sources import schemas, storage, tables

BATCH_MS = 10_000
TRIGGER = "10 seconds"
HOUR_MS = 3_600_000
# Bucket of messages without an arrival time; every baseline is newer.
NO_ARRIVAL = -1


def arrival_bucket(arrival_ts: Column, width_ms: int = BATCH_MS) -> Column:
    """Start (epoch ms) of the epoch-aligned arrival bucket of a message."""
    return F.floor(F.unix_micros(arrival_ts) / F.lit(width_ms * 1000)).cast("bigint") * width_ms


def feed_stream(spark: SparkSession, data_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a feed table with its declared schema.

    The table may be a folder of files (a landing zone) or a single file; new files are
    picked up as they land.
    """
    path = tables.table_path(data_dir, table)
    fs, hpath, _ = storage.filesystem(spark, path)
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(data_dir)
    return reader.parquet(path)


def kafka_feed_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Stream a quote topic in the feed table's shape (needs the Kafka connector).

    msg_id combines the topic partition and offset (unique per message), msg_key and
    payload are the UTF-8 key and value, arrival_ts is the broker timestamp.  Partitions
    of the topic are read in parallel by the executors.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrival_ts"))


def in_hours(df: DataFrame) -> DataFrame:
    """Add the arrival hour of each row's bucket."""
    hour = F.floor(F.col("batch_start") / HOUR_MS).cast("bigint")
    return df.withColumn("arrival_hour", hour)


def append(df: DataFrame, path: str) -> None:
    """Add rows to a table kept by arrival hour."""
    (df.hint("rebalance", "arrival_hour").write.mode("append")
     .partitionBy("arrival_hour").parquet(path))


def read(spark: SparkSession, path: str, schema: StructType, hours: list[int] | None = None) -> DataFrame:
    """A table kept by arrival hour; with ``hours``, only their folders are listed."""
    if "arrival_hour" not in schema.fieldNames():
        schema = StructType([*schema.fields, StructField("arrival_hour", LongType())])
    fs, _, jvm = storage.filesystem(spark, path)
    folders = [path] if hours is None else [f"{path}/arrival_hour={h}" for h in hours]
    found = [f for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f))]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def replace_buckets(rows: DataFrame, buckets: DataFrame, path: str, version: str) -> None:
    """Store ``rows`` as all that the table holds for ``buckets`` from now on.

    Both have ``batch_start``.  The list of buckets is written last, so readers see each
    bucket as its newest finished version left it, also where that has no rows.
    """
    append(in_hours(rows.withColumn("version", F.lit(version))), path)
    append(in_hours(buckets.select("batch_start", F.lit(version).alias("version"))),
            f"{path}-buckets")


def with_bucket(schema: StructType) -> StructType:
    """The schema with ``batch_start``, which every table kept by bucket has."""
    own = StructType(list(schema.fields))
    return own if "batch_start" in own.fieldNames() else own.add("batch_start", LongType())


def stored(spark: SparkSession, path: str, schema: StructType,
           hours: list[int] | None = None) -> DataFrame:
    """Current rows of a table written by ``replace_buckets``; empty if there is none yet."""
    key = with_bucket(StructType()).add("version", StringType())
    newest = (read(spark, f"{path}-buckets", key, hours)
              .groupBy("batch_start").agg(F.max("version").alias("version")))
    rows = read(spark, path, with_bucket(schema).add("version", StringType()), hours)
    return (rows.join(newest, ["batch_start", "version"], "left_semi")
            .select(*schema.fieldNames()))


def prices_with_batch(decoded: DataFrame, forex: bool) -> DataFrame:
    """Price rows of whole buckets, with the bucket start for detection at its baseline."""
    rets = R.percent_returns(DEC.valid_rows(decoded, "batch_start"), scope=["batch_start"],
                             bounded_scope=True)
    if forex:
        return rets.withColumn("lagged_mid_price", F.col("lagged_price"))
    return rets


def detect_at_batch(prices: DataFrame, snapshots: DataFrame, k: float = 3.0) -> DataFrame:
    """Anomalies against the snapshot current at each row's bucket start."""
    joined = B.attach_snapshot_asof(prices, snapshots, F.col("batch_start"))
    return DET.flag_outside(joined, k).select(*DET.ANOMALY_COLUMNS, "batch_start")


@dataclass
class FeedJob:
    """Settings of one feed's streaming job."""

    feed: str               # 'stock' or 'forex'
    data_dir: str           # folder with the feed table and the snapshot table
    out_dir: str            # folder of the stored tables and the checkpoint
    k: float = 3.0
    # Called with (session, touched hours, version) once a micro-batch's anomalies are stored.
    after_batch: Callable[[SparkSession, list[int], str], None] | None = None

    @property
    def forex(self) -> bool:
        return self.feed == "forex"

    @property
    def prices_path(self) -> str:
        return f"{self.out_dir}/{'pair_prices' if self.forex else 'stock_prices'}"

    @property
    def anomalies_path(self) -> str:
        return f"{self.out_dir}/{'pair_anomalies' if self.forex else 'stock_anomalies'}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine_{self.feed}"

    @property
    def messages_path(self) -> str:
        return f"{self.out_dir}/messages_{self.feed}"

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/_checkpoints/{self.feed}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's messages, then the results of every bucket they fall in."""
        spark = batch.sparkSession
        version = f"{time.time_ns():020d}-{batch_id}"
        decode = DEC.decode_forex if self.forex else DEC.decode_stock
        landed = in_hours(decode(batch).withColumns({
            "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
            "batch_start": F.coalesce(arrival_bucket(F.col("arrival_ts")), F.lit(NO_ARRIVAL)),
        })).persist()
        try:
            touched = landed.groupBy("arrival_hour").agg(F.min("batch_start"), F.max("batch_start")).collect()
            if not touched:
                return
            hours = [hour for hour, _, _ in touched]
            # Literal bounds, by which the file statistics of a long hour spare most of its files.
            near = F.col("batch_start").between(min(first for _, first, _ in touched), max(last for _, _, last in touched))
            append(landed, self.messages_path)
            buckets = landed.select("batch_start").distinct()
            whole = read(spark, self.messages_path, landed.schema, hours).where(near).join(
                buckets, "batch_start", "left_semi")
            self._store_results(whole, buckets, version)
            if self.after_batch:
                self.after_batch(spark, hours, version)
        finally:
            landed.unpersist()

    def _store_results(self, whole: DataFrame, buckets: DataFrame, version: str) -> None:
        spark = whole.sparkSession
        replace_buckets(DEC.rejects(whole, self.feed, "batch_start"), buckets,
                        self.quarantine_path, version)
        prices = prices_with_batch(whole, self.forex).persist()
        try:
            rows = prices
            if self.forex:
                rows = prices.withColumn("processing_time", F.current_timestamp())
            schema = schemas.FOREX_PRICES if self.forex else schemas.STOCK_PRICES
            rows = rows.select(*schema.fieldNames(), "batch_start")
            replace_buckets(storage.require_not_null(rows, "time", "code"), buckets,
                            self.prices_path, version)
            anomalies = detect_at_batch(prices, tables.snapshots(spark, self.data_dir), self.k)
            replace_buckets(anomalies, buckets, self.anomalies_path, version)
        finally:
            prices.unpersist()

    def start(self, spark: SparkSession, available_now: bool = False,
              max_files_per_trigger: int | None = None,
              source: DataFrame | None = None) -> StreamingQuery:
        """Start the job; ``available_now`` processes what has landed, then stops.

        ``source`` replaces the feed table's files, e.g. ``kafka_feed_stream(...)``.
        """
        messages = source if source is not None else feed_stream(
            spark, self.data_dir, f"{self.feed}_feed", max_files_per_trigger)
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint)
                  .queryName(f"{self.feed}_feed_{abs(hash(self.out_dir)) % 10**8}"))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=TRIGGER))
        return writer.start()
