"""Daily load: stored prices follow newly landed messages without recomputing the history.

A run takes the messages of one UTC arrival date.  Each new quote gets a return, and so does
its successor, whose previous quote it has become.  Only the days of a symbol in
which new quotes fall are read again; the quotes just before and after them come from a small
table with the first and last quote of each slice.  What a run changes is the stored price
table: price rows marked as inserted, updated or deleted, of which readers see the newest.

Tables below the output folder, all kept by ``run_day`` and written once per run:
``messages`` (decoded quotes), ``quarantine``, ``slice_edges`` and ``price_changes``.  A run
depends on the feed and on earlier runs only, so one that stopped half-way is repeated as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators import decode as DEC
from tickwatch.operators.sequence import DEFAULT_BUCKET_MS, previous_in_sequence
from tickwatch.plans import common as C
from tickwatch.session import run_dir
from tickwatch.sources import storage, tables

MESSAGES, QUARANTINE, EDGES, CHANGES = "messages", "quarantine", "slice_edges", "price_changes"
QUOTE = ["seq", "time", "code", "bid_price", "ask_price"]
LOG_COLUMNS = ["feed", "run_day", "seq", "change", "lagged_price", "percent_change"]
# Quote dates of one run that are named in the filter on earlier messages; a run that
# touches more of them reads all dates.
NAMED_DATES = 1000

_EDGE = "struct<time: bigint, seq: bigint, bid_price: double, ask_price: double>"
SCHEMAS = {
    MESSAGES: "feed string, seq bigint, time bigint, code string, bid_price double, ask_price double, "
              "reason string, payload string, run_day date, quote_date date",
    EDGES: f"feed string, code string, slice bigint, first {_EDGE}, last {_EDGE}, run_day date",
    CHANGES: "seq bigint, time bigint, code string, bid_price double, ask_price double, mid_price double, "
             "bid_ask_spread double, lagged_price double, percent_change double, feed string, run_day date, change string",
}


def _read(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return storage.read_parts(spark, f"{out_dir}/{name}", SCHEMAS[name])


def _slice(time: Column) -> Column:
    return TC.bucket_of(time, DEFAULT_BUCKET_MS)


def arrival_days(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """UTC dates on which messages of either feed arrived."""
    day = TC.utc_date(F.unix_millis("arrival_ts")).alias("day")
    feeds = [tables.read_table(spark, data_dir, f"{feed}_feed").select(day) for feed in ("stock", "forex")]
    return sorted(r.day for r in feeds[0].union(feeds[1]).distinct().collect())


def land_messages(spark: SparkSession, data_dir: str, out_dir: str, day: dt.date) -> None:
    """Store the day's messages decoded once each, its rejects, and the edges of its slices."""
    start = (day - dt.date(1970, 1, 1)).days * TC.MS_PER_DAY * 1000
    arrived = F.col("arrival_ts").between(F.timestamp_micros(F.lit(start)),
                                          F.timestamp_micros(F.lit(start + TC.MS_PER_DAY * 1000 - 1)))
    decoded = [decode(tables.read_table(spark, data_dir, f"{feed}_feed").where(arrived)).withColumn("feed", F.lit(feed))
               for feed, decode in (("stock", DEC.decode_stock), ("forex", DEC.decode_forex))]
    messages = (decoded[0].unionByName(decoded[1]).dropDuplicates(["feed", "seq"]).select(
        "feed", *QUOTE, "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        F.lit(day).alias("run_day"), storage.quote_date(F.col("time")).alias("quote_date")))
    storage.replace_part(messages, f"{out_dir}/{MESSAGES}", "run_day", day, ("quote_date",))
    landed = _read(spark, out_dir, MESSAGES).where(F.col("run_day") == F.lit(day))
    rejects = landed.where("reason is not null").select("feed", F.col("seq").alias("msg_id"), "reason", "payload", "run_day")
    storage.replace_part(rejects, f"{out_dir}/{QUARANTINE}", "run_day", day)
    quote = F.struct("time", "seq", "bid_price", "ask_price")
    edges = (landed.where("reason is null").groupBy("feed", "code", _slice(F.col("time")).alias("slice"))
             .agg(F.min(quote).alias("first"), F.max(quote).alias("last")).withColumn("run_day", F.lit(day)))
    storage.replace_part(edges, f"{out_dir}/{EDGES}", "run_day", day)


def _neighbours(edges: DataFrame, day: dt.date) -> DataFrame:
    """Stored quotes next to the slices that the day's quotes fall in.

    ``judged`` marks those after such a slice, whose previous quote may be another one now.
    """
    earlier = F.col("run_day") < F.lit(day)
    slices = edges.groupBy("feed", "code", "slice").agg(
        F.min(F.when(earlier, F.col("first"))).alias("first"), F.max(F.when(earlier, F.col("last"))).alias("last"),
        F.max(~earlier).alias("touched"))
    series = Window.partitionBy("feed", "code").orderBy("slice")
    after = F.coalesce(F.lag("touched").over(series), F.lit(False))
    before = F.coalesce(F.lead("touched").over(series), F.lit(False))
    beside = slices.select("feed", "code", "first", "last", "touched", after.alias("after"), before.alias("before"))
    first = F.struct("first.*", F.lit(True).alias("judged"))
    last = F.struct("last.*", F.lit(False).alias("judged"))
    both = (F.when(~F.col("after"), F.array(last))
            .when(F.col("before") & (F.col("first.seq") != F.col("last.seq")), F.array(first, last))
            .otherwise(F.array(first)))
    return beside.where("not touched and (after or before)").select("feed", "code", F.inline(both))


def price_changes(spark: SparkSession, out_dir: str, day: dt.date) -> DataFrame:
    """Price rows that the day's messages insert, update or delete, by the stored tables alone."""
    messages = _read(spark, out_dir, MESSAGES).where("reason is null").select("feed", *QUOTE, "run_day", "quote_date")
    edges = _read(spark, out_dir, EDGES).where(F.col("run_day") <= F.lit(day))
    landed = messages.where(F.col("run_day") == F.lit(day))
    earlier = messages.where(F.col("run_day") < F.lit(day))
    dates = [r.quote_date for r in landed.select("quote_date").distinct().limit(NAMED_DATES + 1).collect()]
    if len(dates) <= NAMED_DATES:
        earlier = earlier.where(F.col("quote_date").isNull() | F.col("quote_date").isin([d for d in dates if d]))
    touched = edges.where(F.col("run_day") == F.lit(day)).select("feed", "code", "slice")
    columns = ["feed", *QUOTE, "judged"]
    stored = (earlier.withColumn("slice", _slice(F.col("time"))).join(touched, ["feed", "code", "slice"], "left_semi")
              .withColumn("judged", F.lit(True)).select(columns).unionByName(_neighbours(edges, day).select(columns)))

    def with_previous(rows: DataFrame, prefix: str) -> DataFrame:
        return previous_in_sequence(rows, ["feed", "code"], ["time", "seq"], ["mid_price"], _slice(F.col("time")), prefix)

    mid = P.mid_price(F.col("bid_price"), F.col("ask_price"))
    before = with_previous(stored.withColumn("mid_price", mid), "old_")
    new = landed.select("feed", *QUOTE, F.lit(True).alias("judged"), mid.alias("mid_price"),
                        F.lit(None).cast("double").alias("old_mid_price"))
    rows = with_previous(before.unionByName(new), "new_").where("judged")
    was, now = (F.coalesce(F.col(c) != 0, F.lit(False)) for c in ("old_mid_price", "new_mid_price"))
    change = (F.when(now & ~was, "insert").when(was & ~now, "delete")
              .when(was & now & (F.col("old_mid_price") != F.col("new_mid_price")), "update"))
    lagged = F.when(now, F.col("new_mid_price"))
    return rows.withColumn("change", change).where("change is not null").select(
        *QUOTE, "mid_price", P.bid_ask_spread(F.col("bid_price"), F.col("ask_price")).alias("bid_ask_spread"),
        lagged.alias("lagged_price"), P.percent_change(F.col("mid_price"), lagged).alias("percent_change"),
        "feed", F.lit(day).alias("run_day"), "change")


def load_day(spark: SparkSession, data_dir: str, out_dir: str, day: dt.date) -> None:
    """Bring the stored prices up to date with the messages of one arrival date.

    Run it once the date is over, and dates in order.  Repeating it changes nothing.
    """
    land_messages(spark, data_dir, out_dir, day)
    storage.replace_part(price_changes(spark, out_dir, day), f"{out_dir}/{CHANGES}", "run_day", day, ("feed", "change"))


def stored_prices(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """The price rows of a feed as the last run left them.

    Updates and deletions are kept in folders of their own and are few, as only late quotes
    cause them; they tell which older rows no longer count.
    """
    rows = _read(spark, out_dir, CHANGES).where(F.col("feed") == feed)
    newest = rows.where("change <> 'insert'").groupBy("seq").agg(F.max("run_day").alias("since"))
    return (rows.where("change <> 'delete'").join(newest, "seq", "left")
            .where(F.col("since").isNull() | (F.col("run_day") >= F.col("since")))
            .select(*QUOTE, "mid_price", "bid_ask_spread", "lagged_price", "percent_change"))


def incremental_prices_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every arrival date that has not been loaded yet, and return the log of all runs."""
    out = out_dir.rstrip("/") if out_dir else run_dir(spark, "incremental_prices")
    fs, done, jvm = storage.filesystem(spark, f"{out}/finished_runs")
    fs.mkdirs(done)
    finished = {s.getPath().getName() for s in fs.listStatus(done)}
    for day in arrival_days(spark, data_dir):
        if day.isoformat() not in finished:
            load_day(spark, data_dir, out, day)
            fs.create(jvm.org.apache.hadoop.fs.Path(f"{out}/finished_runs/{day.isoformat()}"), True).close()
    return _read(spark, out, CHANGES).select(*LOG_COLUMNS)


# The log by brute force: all returns anew for the messages up to each arrival date.
INCREMENTAL_PRICES_JOB_SQL = C.with_sql(
    C.STOCK_DECODED_SQL + "," + C.FOREX_DECODED_SQL,
    """, quotes AS (
         SELECT feed, seq, time, code, (bid_price + ask_price) / 2 AS mid, epoch_us(arrival_ts) // 86400000000 AS day
         FROM (SELECT 'stock' AS feed, * FROM stock_quotes UNION ALL SELECT 'forex', * FROM forex_quotes)),
       days AS (SELECT DISTINCT epoch_us(arrival_ts) // 86400000000 AS run FROM
                (SELECT arrival_ts FROM stock_feed UNION ALL SELECT arrival_ts FROM forex_feed)),
       states AS (
         SELECT feed, run, seq, mid,
                nullif(lag(mid) OVER (PARTITION BY feed, run, code ORDER BY time, seq), 0) AS lagged
         FROM days JOIN quotes ON day <= run),
       steps AS (SELECT *, lag(lagged) OVER (PARTITION BY feed, seq ORDER BY run) AS old FROM states)
       SELECT feed, DATE '1970-01-01' + CAST(run AS INTEGER) AS run_day, seq,
              CASE WHEN old IS NULL THEN 'insert' WHEN lagged IS NULL THEN 'delete' ELSE 'update' END AS change,
              lagged AS lagged_price, (mid - lagged) / lagged * 100 AS percent_change
       FROM steps WHERE lagged IS DISTINCT FROM old""")
