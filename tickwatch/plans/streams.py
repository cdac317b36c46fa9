"""Streaming queries: run a feed job over what has landed and read its stored output.

Each function starts the streaming job with an ``availableNow`` trigger (process what has
landed, then stop), into a fresh folder under the session's shared folder unless one is
given, and returns the stored table.  A live deployment starts the same jobs with the
10-second trigger (see ``feed_application``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators import decode as DEC
from tickwatch.operators import falls as FALL
from tickwatch.operators import returns as R
from tickwatch.plans import bars as BARS
from tickwatch.plans import common as C
from tickwatch.session import run_dir
from tickwatch.sources import schemas
from tickwatch.streaming import continuous as CONT
from tickwatch.streaming import corrections as CORR
from tickwatch.streaming import feeds as SF
from tickwatch.streaming import rollups as SR


def _run(spark: SparkSession, feed: str, data_dir: str, out_dir: str | None) -> SF.FeedJob:
    job = SF.FeedJob(feed, data_dir, out_dir or run_dir(spark, f"{feed}_stream"))
    job.start(spark, available_now=True).awaitTermination()
    return job


def stock_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock stream: per-batch differencing and detection; returns the stored anomalies."""
    job = _run(spark, "stock", data_dir, out_dir)
    return SF.stored(spark, job.anomalies_path, schemas.ANOMALIES)


def stock_stream_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price rows the stock stream stores, differenced within each micro-batch."""
    job = _run(spark, "stock", data_dir, out_dir)
    return SF.stored(spark, job.prices_path, schemas.STOCK_PRICES)


def forex_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Currency stream: per-batch differencing and detection; returns stored anomalies."""
    job = _run(spark, "forex", data_dir, out_dir)
    return SF.stored(spark, job.anomalies_path, schemas.ANOMALIES)


def forex_stream_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair price rows the currency stream stores, with processing and quote time."""
    job = _run(spark, "forex", data_dir, out_dir)
    return SF.stored(spark, job.prices_path, schemas.FOREX_PRICES)


def feed_application(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     live: bool = False) -> DataFrame:
    """Run the stock and currency jobs together until either stops.

    With ``live`` the jobs use the 10-second trigger and run until stopped; otherwise they
    process what has landed.  Returns the anomalies both stored, labelled by feed.
    """
    out = out_dir or run_dir(spark, "feed_application")
    jobs = [SF.FeedJob("stock", data_dir, out), SF.FeedJob("forex", data_dir, out)]
    running = [j.start(spark, available_now=not live) for j in jobs]
    if live:
        spark.streams.awaitAnyTermination()
        for q in running:
            q.stop()
    for q in running:
        q.awaitTermination()
    return (SF.stored(spark, jobs[0].anomalies_path, schemas.ANOMALIES)
            .withColumn("feed", F.lit("stock"))
            .unionByName(SF.stored(spark, jobs[1].anomalies_path, schemas.ANOMALIES)
                         .withColumn("feed", F.lit("forex"))))


def batch_edge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history returns the per-batch stream never stores with the same lag.

    The stream's rows are the batch operator scoped to 10-second arrival buckets, so they
    are computed here directly, without running a stream.
    """
    whole = C.stock_returns(spark, data_dir)
    valid = DEC.valid_rows(C.decoded_stock(spark, data_dir), "arrival_ts").withColumn(
        "batch_start", SF.arrival_bucket(F.col("arrival_ts")))
    per_batch = (R.percent_returns(valid, scope=["batch_start"], bounded_scope=True)
                 .select(F.col("seq").alias("_seq"), F.col("lagged_price").alias("_lag")))
    same = (F.col("seq") == F.col("_seq")) & (F.col("lagged_price") == F.col("_lag"))
    return whole.join(per_batch, same, "left_anti").select("seq", "time", "code",
                                                           "percent_change")


def stream_symbol_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         since_ms: int = C.SINCE_MS, intensity: float = C.INTENSITY) -> DataFrame:
    """Running per-symbol totals of recent stream anomalies, after the whole stream."""
    out = out_dir or run_dir(spark, "stream_symbol_rollup")
    job = SF.FeedJob("stock", data_dir, out)
    totals = SR.SymbolTotals(job.anomalies_path, f"{out}/symbol_totals", since_ms, intensity)
    job.after_batch = totals.update
    job.start(spark, available_now=True).awaitTermination()
    return totals.current(spark)


def _run_continuous(spark: SparkSession, data_dir: str, out_dir: str | None,
                    alerts: bool = True) -> CONT.ContinuousJob:
    job = CONT.ContinuousJob(out_dir or run_dir(spark, "continuous"), data_dir if alerts else None)
    job.start(SF.feed_stream(spark, data_dir, "stock_feed"), available_now=True).awaitTermination()
    return job


def stream_continuous_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Returns that carry each symbol's last price across micro-batches."""
    return _run_continuous(spark, data_dir, out_dir, alerts=False).stored(spark, CONT.RETURNS)


def stream_late_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quotes that came after a newer quote of their symbol and were not differenced."""
    return _run_continuous(spark, data_dir, out_dir, alerts=False).stored(spark, CONT.LATE)


def stream_anomaly_bursts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bursts of abnormal continuous returns, once event time has passed them."""
    return SR.closed_bursts(_run_continuous(spark, data_dir, out_dir).stored(spark, CONT.MOVES))


def stream_move_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """An alert at the second abnormal move of a symbol in one direction, with company details."""
    alerts = _run_continuous(spark, data_dir, out_dir).stored(spark, CONT.ALERTS)
    companies = C.company_directory(spark, data_dir).select(
        F.col("symbol").alias("code"), F.col("name").alias("company_name"), "industry")
    return alerts.drop("first_price", "alert_price").join(companies, "code", "left").select(
        "seq", "time", "code", "direction", "start_time", "change_so_far", "batch_start", "company_name", "industry")


def alert_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much of a day's move lay before each alert, and how much after it.

    The day is that of the exchange.  Its last quote counts wherever it arrived, also late.
    """
    alerts = _run_continuous(spark, data_dir, out_dir).stored(spark, CONT.ALERTS).withColumn(
        "day", TC.local_date(F.col("time")))
    quotes = R.mid_and_spread(DEC.valid_rows(C.decoded_stock(spark, data_dir)))
    last = (quotes.groupBy("code", TC.local_date(F.col("time")).alias("day"))
            .agg(F.max(F.struct("time", "seq", "mid_price")).alias("last")))
    first, alert, end = F.col("first_price"), F.col("alert_price"), F.coalesce("last.mid_price", "alert_price")
    return alerts.join(last, ["code", "day"], "left").select(
        "seq", "time", "code", "direction", "first_price", "alert_price", end.alias("last_price"),
        P.percent_change(alert, first).alias("before_change"), P.percent_change(end, alert).alias("after_change"))


def fall_warnings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each stock's deepest fall of every day, and the alert that came before its bottom, if any."""
    alerts = _run_continuous(spark, data_dir, out_dir).stored(spark, CONT.ALERTS)
    return FALL.with_warnings(FALL.deepest_falls(BARS.price_bars(spark, data_dir)), alerts)


def stream_correction_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly: correct the anomalies that the live stream stored, and return the log of changes."""
    job = _run(spark, "stock", data_dir, out_dir)
    return CORR.correct(spark, job.anomalies_path, CORR.true_anomalies(spark, data_dir, job.k))


_BATCH = "epoch_us(arrival_ts) // 10000000 * 10000"

_STREAM_RETURNS = C.STOCK_DECODED_SQL + f""",
stream_prices AS (
  SELECT seq, time, code, bid_price, ask_price, mid_price, bid_ask_spread, lagged_price,
         (mid_price - lagged_price) / lagged_price * 100 AS percent_change, batch_start
  FROM (SELECT *, (bid_price + ask_price) / 2 AS mid_price, ask_price - bid_price AS bid_ask_spread,
               {_BATCH} AS batch_start,
               lag((bid_price + ask_price) / 2) OVER (PARTITION BY code, {_BATCH} ORDER BY time, seq)
                 AS lagged_price
        FROM stock_quotes)
  WHERE lagged_price IS NOT NULL AND lagged_price <> 0),
stream_snaps AS (
  SELECT fit_time, code, mean, stdev FROM (
    SELECT *, row_number() OVER (PARTITION BY code, fit_time ORDER BY stdev DESC NULLS LAST,
                                 mean DESC NULLS LAST) AS rn
    FROM stock_distributions) WHERE rn = 1)
"""

STOCK_STREAM_PRICES_SQL = C.with_sql(
    _STREAM_RETURNS,
    """SELECT seq, time, code, bid_price, ask_price, mid_price, bid_ask_spread, lagged_price,
              percent_change FROM stream_prices""")

STOCK_STREAM_JOB_SQL = C.with_sql(
    _STREAM_RETURNS,
    """, matched AS (
         SELECT p.seq, p.time, p.code, p.percent_change, s.mean, s.stdev
         FROM stream_prices p ASOF JOIN stream_snaps s
           ON p.code = s.code AND p.batch_start >= s.fit_time * 1000)
       SELECT seq, time, code, percent_change,
              CASE WHEN stdev <> 0 THEN abs(percent_change) / stdev END AS num_of_std_away
       FROM matched
       WHERE percent_change < mean - 3 * stdev OR percent_change > mean + 3 * stdev""")

_FOREX_STREAM = C.FOREX_DECODED_SQL + f""",
forex_stream_prices AS (
  SELECT seq, time, code, bid_price, ask_price, mid_price, bid_ask_spread, lagged_mid_price,
         (mid_price - lagged_mid_price) / lagged_mid_price * 100 AS percent_change, batch_start
  FROM (SELECT *, (bid_price + ask_price) / 2 AS mid_price, ask_price - bid_price AS bid_ask_spread,
               {_BATCH} AS batch_start,
               lag((bid_price + ask_price) / 2) OVER (PARTITION BY code, {_BATCH} ORDER BY time, seq)
                 AS lagged_mid_price
        FROM forex_quotes)
  WHERE lagged_mid_price IS NOT NULL AND lagged_mid_price <> 0),
stream_snaps AS (
  SELECT fit_time, code, mean, stdev FROM (
    SELECT *, row_number() OVER (PARTITION BY code, fit_time ORDER BY stdev DESC NULLS LAST,
                                 mean DESC NULLS LAST) AS rn
    FROM stock_distributions) WHERE rn = 1)
"""

FOREX_STREAM_PRICES_SQL = C.with_sql(
    _FOREX_STREAM,
    """SELECT seq, CAST(current_timestamp AS TIMESTAMP) AS processing_time, time, code,
              bid_price, ask_price, mid_price, bid_ask_spread, lagged_mid_price, percent_change
       FROM forex_stream_prices""")

FOREX_STREAM_JOB_SQL = C.with_sql(
    _FOREX_STREAM,
    """, matched AS (
         SELECT p.seq, p.time, p.code, p.percent_change, s.mean, s.stdev
         FROM forex_stream_prices p ASOF JOIN stream_snaps s
           ON p.code = s.code AND p.batch_start >= s.fit_time * 1000)
       SELECT seq, time, code, percent_change,
              CASE WHEN stdev <> 0 THEN abs(percent_change) / stdev END AS num_of_std_away
       FROM matched
       WHERE percent_change < mean - 3 * stdev OR percent_change > mean + 3 * stdev""")

BATCH_EDGE_LOSSES_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL + "," + _STREAM_RETURNS.replace(C.STOCK_DECODED_SQL + ",", ""),
    """SELECT r.seq, r.time, r.code, r.percent_change FROM stock_returns r
       WHERE NOT EXISTS (SELECT 1 FROM stream_prices p
                         WHERE p.seq = r.seq AND p.lagged_price = r.lagged_price)""")

STREAM_CORRECTION_JOB_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL + "," + _STREAM_RETURNS.replace(C.STOCK_DECODED_SQL + ",", ""),
    f""", judged AS (
         SELECT 'new' AS side, r.seq, r.time, r.code, percent_change, {_BATCH} AS batch_start
         FROM stock_returns r JOIN stock_quotes q ON r.seq = q.seq
         UNION ALL SELECT 'old', seq, time, code, percent_change, batch_start FROM stream_prices),
       found AS (
         SELECT j.*, abs(percent_change) / nullif(stdev, 0) AS score
         FROM judged j ASOF JOIN stream_snaps s ON j.code = s.code AND j.batch_start >= s.fit_time * 1000
         WHERE percent_change < mean - 3 * stdev OR percent_change > mean + 3 * stdev)
       SELECT seq, coalesce(n.time, o.time) AS time, coalesce(n.code, o.code) AS code,
              CASE WHEN o.code IS NULL THEN 'insert' WHEN n.code IS NULL THEN 'delete' ELSE 'update' END AS change,
              n.percent_change, n.score AS num_of_std_away, o.percent_change AS old_percent_change
       FROM (SELECT * FROM found WHERE side = 'new') n FULL JOIN (SELECT * FROM found WHERE side = 'old') o USING (seq)
       WHERE n.percent_change IS DISTINCT FROM o.percent_change""")

STREAM_SYMBOL_ROLLUP_SQL = C.with_sql(
    STOCK_STREAM_JOB_SQL.replace("WITH ", "", 1).split("\n       SELECT seq, time, code, percent_change,")[0]
    + """, stream_anomalies AS (
         SELECT seq, time, code, percent_change,
                CASE WHEN stdev <> 0 THEN abs(percent_change) / stdev END AS num_of_std_away
         FROM matched
         WHERE percent_change < mean - 3 * stdev OR percent_change > mean + 3 * stdev)""",
    f"""SELECT code, sum(percent_change) AS x, sum(num_of_std_away * sign(percent_change)) AS y,
               count(*) AS z
        FROM stream_anomalies
        WHERE time > {C.SINCE_MS} AND num_of_std_away > {C.INTENSITY}
        GROUP BY code""")

# Quotes with the newest (time, seq) of their code in earlier buckets, which makes them late.
_CONTINUOUS = C.STOCK_DECODED_SQL + f""",
placed AS (SELECT *, (bid_price + ask_price) / 2 AS mid_price, {_BATCH} AS batch_start,
                  CAST(time AS HUGEINT) * 10000000000000 + seq AS place FROM stock_quotes),
tops AS (SELECT code, batch_start, max(place) AS top FROM placed GROUP BY ALL),
before AS (SELECT code, batch_start, max(top) OVER (PARTITION BY code ORDER BY batch_start
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM tops),
marked AS (SELECT p.*, coalesce(place <= newest, false) AS late FROM placed p JOIN before USING (code, batch_start)),
continuous AS (
  SELECT seq, time, code, mid_price, lagged_price, (mid_price - lagged_price) / lagged_price * 100 AS percent_change,
         batch_start
  FROM (SELECT *, lag(mid_price) OVER (PARTITION BY code ORDER BY time, seq) AS lagged_price FROM marked WHERE NOT late)
  WHERE lagged_price <> 0)
"""

STREAM_CONTINUOUS_RETURNS_SQL = C.with_sql(_CONTINUOUS, "SELECT * EXCLUDE (batch_start) FROM continuous")

STREAM_LATE_QUOTES_SQL = C.with_sql(_CONTINUOUS, "SELECT seq, time, code, arrival_ts FROM marked WHERE late")

# An alert is the second member of a chain of anomalies: numbered from where a longer gap ended.
_ALERTS = _CONTINUOUS + "," + C.COMPANY_DIRECTORY_SQL + f""",
snaps AS (
  SELECT fit_time, code, mean, stdev FROM (
    SELECT *, row_number() OVER (PARTITION BY code, fit_time ORDER BY stdev DESC NULLS LAST,
                                 mean DESC NULLS LAST) AS rn
    FROM stock_distributions) WHERE rn = 1),
moves AS (
  SELECT r.*, CASE WHEN percent_change > 0 THEN 'up' ELSE 'down' END AS direction
  FROM continuous r ASOF JOIN snaps s ON r.code = s.code AND r.batch_start >= s.fit_time * 1000
  WHERE (percent_change < mean - 3 * stdev OR percent_change > mean + 3 * stdev) AND percent_change <> 0),
chains AS (
  SELECT *, sum(begins) OVER (PARTITION BY code, direction ORDER BY time, seq) AS chain
  FROM (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY code, direction ORDER BY time, seq) <= {CONT.GAP_MS}
                       THEN 0 ELSE 1 END AS begins FROM moves)),
alerts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n, first_value(time) OVER w AS start_time, sum(percent_change) OVER w AS change_so_far,
           first_value(lagged_price) OVER w AS first_price
    FROM chains WINDOW w AS (PARTITION BY code, direction, chain ORDER BY time, seq)) WHERE n = 2)
"""

STREAM_MOVE_ALERTS_SQL = C.with_sql(
    _ALERTS,
    """SELECT seq, time, code, direction, start_time, change_so_far, batch_start, name AS company_name, industry
       FROM alerts LEFT JOIN company_directory ON symbol = code""")

ALERT_BACKTEST_SQL = C.with_sql(
    _ALERTS,
    """, days AS (
         SELECT code, CAST(timezone('America/New_York', make_timestamptz(time * 1000)) AS DATE) AS day,
                arg_max(mid_price, place) AS last_price FROM placed GROUP BY ALL)
       SELECT seq, time, a.code, direction, first_price, mid_price AS alert_price, last_price,
              (mid_price - first_price) / first_price * 100 AS before_change,
              (last_price - mid_price) / nullif(mid_price, 0) * 100 AS after_change
       FROM alerts a JOIN days d ON a.code = d.code
            AND d.day = CAST(timezone('America/New_York', make_timestamptz(time * 1000)) AS DATE)""")

# Every pair of bars of a code and day, and every alert of the code.
FALL_WARNINGS_SQL = C.with_sql(
    _ALERTS + "," + BARS.BARS_SQL,
    """, closes AS (SELECT code, bar_start, close,
                           CAST(timezone('America/New_York', make_timestamptz(bar_start * 1000)) AS DATE) AS day FROM bars),
       falls AS (
         SELECT code, day, a.bar_start AS peak_time, a.close AS peak_price, b.bar_start AS trough_time,
                b.close AS trough_price, (b.close - a.close) / a.close * 100 AS fall_percent
         FROM closes a JOIN closes b USING (code, day) WHERE a.bar_start < b.bar_start AND b.close < a.close
         QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY fall_percent, trough_time, peak_time DESC) = 1)
       SELECT f.*, w.seq AS alert_seq, w.mid_price AS alert_price,
              (trough_price - w.mid_price) / nullif(w.mid_price, 0) * 100 AS loss_after_alert
       FROM falls f LEFT JOIN alerts w ON f.code = w.code AND direction = 'down' AND w.time >= peak_time + 300000
                                       AND w.batch_start < trough_time + 300000
       QUALIFY row_number() OVER (PARTITION BY f.code, day ORDER BY w.time NULLS LAST, w.seq) = 1""")
