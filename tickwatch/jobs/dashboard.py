"""Everything the web front end shows, built from the stored prices and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.jobs import backfill as BF
from tickwatch.operators import detect as DET
from tickwatch.operators import reports as REP
from tickwatch.plans import common as C
from tickwatch.session import run_dir
from tickwatch.sources import storage

ANOMALY_LIST, BUBBLES, CHARTS = "anomaly_list", "bubbles", "charts"


def publish_in_order(spark: SparkSession, path: str, rows: DataFrame, *order: str) -> DataFrame:
    """Publish a table whose files follow each other in ``order``, and read it back.

    Range partitions put a long series into several files and short ones together, so no
    series is a task of its own.
    """
    storage.publish_version(spark, path, rows.repartitionByRange(*order).sortWithinPartitions(*order), "refresh")
    return storage.read_current(spark, path, rows.schema)


def refresh_dashboard(spark: SparkSession, stored_dir: str, directory: DataFrame, out_dir: str,
                      since_ms: int = C.SINCE_MS, intensity: float = C.INTENSITY) -> DataFrame:
    """Write the anomaly list, the bubbles and the price chart behind each bubble.

    ``stored_dir`` holds the price and anomaly tables of a backfill; raw messages are not
    read.  Each output replaces its older version at once.  A chart has all stored prices
    of its code, and marks all its anomalies, also those too old or too weak for the list.
    Returns the charts.
    """
    anomalies = BF.read_stored(spark, f"{stored_dir}/{BF.ANOMALIES}", DET.ANOMALY_COLUMNS)
    prices = BF.read_stored(spark, f"{stored_dir}/{BF.PRICES}", ["seq", "time", "code", "ask_price"])
    listed = publish_in_order(spark, f"{out_dir}/{ANOMALY_LIST}", REP.recent(anomalies, since_ms, intensity), "time", "seq")
    bubbles = publish_in_order(spark, f"{out_dir}/{BUBBLES}", REP.bubbles(REP.rollup(listed), directory), "name")
    charts = REP.annotated_charts(prices, anomalies, bubbles.select(F.col("name").alias("code")))
    return publish_in_order(spark, f"{out_dir}/{CHARTS}", charts, "code", "time", "seq")


def dashboard_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store prices and anomalies of the whole feed, then refresh all that the front end shows."""
    out = out_dir.rstrip("/") if out_dir else run_dir(spark, "dashboard_refresh")
    BF.stock_anomaly_backfill(spark, data_dir, out)
    return refresh_dashboard(spark, out, C.company_directory(spark, data_dir), out)


DASHBOARD_REFRESH_JOB_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL,
    f"""SELECT r.seq, r.time, r.code, r.ask_price AS price,
               CASE WHEN a.percent_change > 0 THEN '+' ELSE '-' END
                 || CAST(trunc(a.num_of_std_away) AS BIGINT) AS title, a.percent_change AS text
        FROM stock_returns r LEFT JOIN stock_anomalies a ON r.seq = a.seq
        WHERE r.code IN (SELECT code FROM stock_anomalies
                         WHERE time > {C.SINCE_MS} AND num_of_std_away > {C.INTENSITY})""")
