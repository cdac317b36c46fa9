"""Continuous returns: moves across micro-batches, and alerts as soon as moves repeat.

The per-batch job loses the move across every batch edge.  Here each quote is differenced
against the previous quote of its symbol, whichever batch brought it.  A quote is late when an
earlier 10-second arrival bucket already held a quote of its symbol with greater or equal
(time, seq); late quotes are kept apart and never differenced.  So what a bucket gives depends
on earlier buckets only: the newest quote before it, and the quotes in it.

A micro-batch stores its quotes and recomputes the arrival hours from the first one that it
touches, as their newest version.  What came before is one stored quote per symbol and hour.  A
bucket split over micro-batches, a replay or a restart thus leave the rows of a single pass.
Landings in order touch the current hour only; an old message makes later hours be computed again.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators import baselines as B
from tickwatch.operators import decode as DEC
from tickwatch.operators import detect as DET
from tickwatch.operators.sequence import previous_in_sequence
from tickwatch.sources import schemas, tables
from tickwatch.streaming import feeds as SF

RETURNS, LATE, QUOTES, NEWEST = "continuous_returns", "late_quotes", "continuous_quotes", "newest_quotes"
MOVES, ALERTS = "continuous_anomalies", "move_alerts"
SCHEMAS = {name: schemas.columns(text) for name, text in {
    RETURNS: "seq bigint, time bigint, code string, mid_price double, lagged_price double, percent_change double",
    LATE: "seq bigint, time bigint, code string, arrival_ts timestamp",
    QUOTES: "seq bigint, time bigint, code string, mid_price double, arrival_ts timestamp, batch_start bigint",
    NEWEST: "code string, time bigint, seq bigint, mid_price double",
    MOVES: "seq bigint, time bigint, code string, percent_change double, num_of_std_away double, lagged_price double, "
           "mid_price double, batch_start bigint",
    ALERTS: "seq bigint, time bigint, code string, direction string, start_time bigint, change_so_far double, "
            "first_price double, alert_price double, batch_start bigint",
}.items()}

# Moves of one direction at most so far apart belong together.
GAP_MS = 1_800_000


def in_arrival_order(quotes: DataFrame, newest: DataFrame) -> DataFrame:
    """Add ``late``, ``lagged_price`` and ``percent_change`` to distinct quotes.

    ``newest`` has the newest quote (code, time, seq, mid_price) of each symbol before them.
    Raw quotes are only compared within their symbol and 10-second bucket.
    """
    quote = F.struct("time", "seq", "mid_price")
    earlier = Window.partitionBy("code").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    tops = (quotes.groupBy("code", "batch_start").agg(F.max(quote).alias("top"))
            .withColumn("top", F.max("top").over(earlier))
            .join(newest.select("code", quote.alias("stored")), "code", "left")
            .select("code", "batch_start", F.greatest("top", "stored").alias("last")))
    late = (F.col("time") < F.col("last.time")) | ((F.col("time") == F.col("last.time")) & (F.col("seq") <= F.col("last.seq")))
    within = Window.partitionBy("code", "batch_start", "late").orderBy("time", "seq")
    rows = quotes.join(tops, ["code", "batch_start"]).withColumn("late", F.coalesce(late, F.lit(False)))
    lagged = F.when(~F.col("late"), F.coalesce(F.lag("mid_price").over(within), F.col("last.mid_price")))
    return (rows.withColumn("lagged_price", lagged).drop("last")
            .withColumn("percent_change", P.percent_change(F.col("mid_price"), F.col("lagged_price"))))


def second_moves(moves: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """The second anomaly of each burst: a run of one symbol and direction without longer gaps.

    Which anomaly is second depends on the two before it only, so a burst need not be over.
    """
    keys, order = ["code", "direction"], ["time", "seq"]
    bucket = TC.bucket_of(F.col("time"), DET.BURST_BUCKET_MS)
    directed = moves.withColumn("direction", DET.direction(F.col("percent_change"))).where("direction is not null")
    linked = previous_in_sequence(directed, keys, order, ["time", "percent_change", "lagged_price"], bucket)
    begins = F.col("prev_time").isNull() | (F.col("time") - F.col("prev_time") > gap_ms)
    pairs = previous_in_sequence(linked.withColumn("begins", begins), keys, order, ["begins"], bucket)
    return pairs.where("not begins and prev_begins").select(
        "seq", "time", "code", "direction", F.col("prev_time").alias("start_time"),
        (F.col("prev_percent_change") + F.col("percent_change")).alias("change_so_far"),
        F.col("prev_lagged_price").alias("first_price"), F.col("mid_price").alias("alert_price"), "batch_start")


@dataclass
class ContinuousJob:
    """Continuous returns of the stock feed, and alerts on them when ``data_dir`` is given."""

    out_dir: str                   # folder of the stored tables and the checkpoint
    data_dir: str | None = None    # folder with the snapshot table that moves are judged by
    k: float = P.DEFAULT_K

    def stored(self, spark: SparkSession, name: str) -> DataFrame:
        """Current rows of one of the job's tables."""
        return SF.stored(spark, f"{self.out_dir}/{name}", SCHEMAS[name])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's quotes, then the results from the first hour they fall in."""
        spark, version = batch.sparkSession, f"{time.time_ns():020d}-{batch_id}"
        mid = P.mid_price(F.col("bid_price"), F.col("ask_price")).alias("mid_price")
        landed = SF.in_hours(DEC.valid_rows(DEC.decode_stock(batch), "arrival_ts").select(
            "seq", "time", "code", mid, "arrival_ts",
            F.coalesce(SF.arrival_bucket(F.col("arrival_ts")), F.lit(SF.NO_ARRIVAL)).alias("batch_start"))).persist()
        try:
            hour = landed.agg(F.min("arrival_hour")).first()[0]
            if hour is None:
                return
            SF.append(landed, f"{self.out_dir}/{QUOTES}")
        finally:
            landed.unpersist()
        quotes = (SF.read(spark, f"{self.out_dir}/{QUOTES}", SCHEMAS[QUOTES]).where(F.col("arrival_hour") >= hour)
                  .dropDuplicates(["seq"]))
        top = F.max(F.struct("time", "seq", "mid_price")).alias("top")
        before = SF.stored(spark, f"{self.out_dir}/{NEWEST}", SF.with_bucket(SCHEMAS[NEWEST])).where(
            F.col("batch_start") < hour * SF.HOUR_MS)
        rows = in_arrival_order(quotes, before.groupBy("code").agg(top).select("code", "top.*")).persist()
        try:
            self._store_results(rows, quotes.groupBy("code", "arrival_hour").agg(top), hour * SF.HOUR_MS, version)
        finally:
            rows.unpersist()

    def _store_results(self, rows: DataFrame, newest: DataFrame, start: int, version: str) -> None:
        spark, buckets = rows.sparkSession, rows.select("batch_start").distinct()

        def replace(results: DataFrame, name: str, within: DataFrame = buckets) -> None:
            columns = SCHEMAS[name].fieldNames()
            SF.replace_buckets(results.select(*columns, *["batch_start"] * ("batch_start" not in columns)),
                               within, f"{self.out_dir}/{name}", version)

        newest = newest.select("code", "top.*", (F.col("arrival_hour") * SF.HOUR_MS).alias("batch_start"))
        replace(newest, NEWEST, newest.select("batch_start").distinct())
        returns = rows.where("percent_change is not null")
        replace(returns, RETURNS)
        replace(rows.where("late"), LATE)
        if self.data_dir is None:
            return
        judged = B.attach_snapshot_asof(returns, tables.snapshots(spark, self.data_dir), F.col("batch_start"))
        replace(DET.flag_outside(judged, self.k), MOVES)
        moves = self.stored(spark, MOVES)
        first = moves.where(F.col("batch_start") >= start).agg(F.min("time")).first()[0]
        recent = moves.where(F.col("time") >= F.lit(first) - 2 * GAP_MS)
        replace(second_moves(recent).where(F.col("batch_start") >= start), ALERTS)

    def start(self, source: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Run over a stream of feed messages; ``available_now`` stops after what has landed."""
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.out_dir}/_checkpoints/continuous"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=SF.TRIGGER)).start()
