"""Dashboard queries: anomaly lists, rollups, company details, colours and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import reports as REP
from tickwatch.plans import common as C
from tickwatch.sources import tables


def busiest_code(returns: DataFrame) -> DataFrame:
    """One-row frame holding the code with the most stored price rows (ties: smallest).

    Kept as a frame so a report can semi-join on it inside its own plan, without a round
    trip through the driver; ``limit(1)`` bounds it to one row, so it is broadcast.
    """
    top = (returns.groupBy("code").count()
           .orderBy(F.col("count").desc(), F.col("code")).limit(1).select("code"))
    return F.broadcast(top)


def recent_anomalies(spark: SparkSession, data_dir: str, since_ms: int = C.SINCE_MS,
                     intensity: float = C.INTENSITY) -> DataFrame:
    """Anomalies after a date scoring above an intensity, as the anomaly list shows."""
    return REP.recent(C.stock_anomalies(spark, data_dir), since_ms, intensity)


def anomaly_rollup(spark: SparkSession, data_dir: str, since_ms: int = C.SINCE_MS,
                   intensity: float = C.INTENSITY) -> DataFrame:
    """Per-symbol totals of recent anomalies (bubble chart axes)."""
    return REP.rollup(recent_anomalies(spark, data_dir, since_ms, intensity))


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per listed symbol; a repeated symbol resolves to its later row."""
    return C.company_directory(spark, data_dir)


def company_enriched_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies with company name, sector and industry."""
    return REP.with_company(C.stock_anomalies(spark, data_dir), C.company_directory(spark, data_dir))


def abnormal_movers_since(spark: SparkSession, data_dir: str, since_ms: int = C.SINCE_MS,
                          intensity: float = C.INTENSITY) -> DataFrame:
    """Main screen from raw quotes: self-fitted anomalies since a date, rolled up per
    symbol, with company details."""
    rolled = REP.rollup(REP.recent(C.self_fitted(spark, data_dir), since_ms, intensity))
    return REP.with_company(rolled, C.company_directory(spark, data_dir))


def distinct_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null industries of the company list."""
    return REP.distinct_industries(tables.companies(spark, data_dir))


def industry_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable half-transparent colour per industry."""
    return REP.industry_palette(tables.companies(spark, data_dir))


def bubble_chart(spark: SparkSession, data_dir: str, since_ms: int = C.SINCE_MS,
                 intensity: float = C.INTENSITY) -> DataFrame:
    """Bubble records: rollup with company details and industry colour, in code order."""
    return REP.bubbles(anomaly_rollup(spark, data_dir, since_ms, intensity),
                       C.company_directory(spark, data_dir))


def sector_anomaly_rollup(spark: SparkSession, data_dir: str, since_ms: int = C.SINCE_MS,
                          intensity: float = C.INTENSITY) -> DataFrame:
    """Recent anomalies summed per sector and industry."""
    return REP.sector_rollup(recent_anomalies(spark, data_dir, since_ms, intensity),
                             C.company_directory(spark, data_dir))


def daily_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per New York trading date and direction."""
    return REP.daily_counts(C.stock_anomalies(spark, data_dir))


def ticker_price_series(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """One symbol's stored series (ask price) in time order; default: the busiest symbol."""
    prices = C.stock_returns(spark, data_dir)
    if ticker is not None:
        return REP.price_series(prices, ticker)
    return REP.price_series(prices.join(busiest_code(prices), "code", "left_semi"))


def ticker_anomaly_flags(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """Chart flags for one symbol's anomalies; default: the busiest symbol."""
    anomalies = C.stock_anomalies(spark, data_dir)
    if ticker is not None:
        return REP.anomaly_flags(anomalies, ticker)
    chosen = busiest_code(C.stock_returns(spark, data_dir))
    return REP.anomaly_flags(anomalies.join(chosen, "code", "left_semi"))


def price_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices as one ordered (time, ask) array per symbol and UTC day."""
    return REP.series_export(C.stock_returns(spark, data_dir))


_RECENT = f"time > {C.SINCE_MS} AND num_of_std_away > {C.INTENSITY}"

RECENT_ANOMALIES_SQL = C.with_sql(C.STOCK_ANOMALIES_SQL,
                                  f"SELECT * FROM stock_anomalies WHERE {_RECENT}")

ANOMALY_ROLLUP_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL,
    f"""SELECT code, sum(percent_change) AS x, sum(num_of_std_away * sign(percent_change)) AS y,
               count(*) AS z
        FROM stock_anomalies WHERE {_RECENT} GROUP BY code""")

COMPANY_DIRECTORY_SQL = C.with_sql(C.COMPANY_DIRECTORY_SQL, "SELECT * FROM company_directory")

COMPANY_ENRICHED_ANOMALIES_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL + "," + C.COMPANY_DIRECTORY_SQL,
    """SELECT a.*, d.name AS company_name, d.sector, d.industry
       FROM stock_anomalies a LEFT JOIN company_directory d ON a.code = d.symbol""")

ABNORMAL_MOVERS_SINCE_SQL = C.with_sql(
    C.SELF_FITTED_SQL + "," + C.COMPANY_DIRECTORY_SQL,
    f"""SELECT r.code, r.x, r.y, r.z, d.name AS company_name, d.sector, d.industry
        FROM (SELECT code, sum(percent_change) AS x,
                     sum(num_of_std_away * sign(percent_change)) AS y, count(*) AS z
              FROM self_fitted WHERE {_RECENT} GROUP BY code) r
        LEFT JOIN company_directory d ON r.code = d.symbol""")

DISTINCT_INDUSTRIES_SQL = ("SELECT DISTINCT industry FROM nasdaq_companies "
                           "WHERE industry IS NOT NULL")

SECTOR_ANOMALY_ROLLUP_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL + "," + C.COMPANY_DIRECTORY_SQL,
    f"""SELECT d.sector, d.industry, count(DISTINCT a.code) AS symbols, count(*) AS anomalies,
               count(*) FILTER (WHERE a.percent_change > 0) AS up,
               sum(a.percent_change) AS total_change
        FROM (SELECT * FROM stock_anomalies WHERE {_RECENT}) a
        LEFT JOIN company_directory d ON a.code = d.symbol
        GROUP BY d.sector, d.industry""")

DAILY_ANOMALY_COUNTS_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL,
    """SELECT CAST(timezone('America/New_York', to_timestamp(time / 1000.0)) AS DATE) AS day,
              CASE WHEN percent_change > 0 THEN 'up' ELSE 'down' END AS direction,
              count(*) AS n, count(num_of_std_away) AS scored
       FROM stock_anomalies GROUP BY 1, 2""")

_BUSIEST = """(SELECT code FROM stock_returns GROUP BY code
               ORDER BY count(*) DESC, code LIMIT 1)"""

TICKER_PRICE_SERIES_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL,
    f"""SELECT row_number() OVER (ORDER BY time, seq) AS point_no, time, ask_price AS price
        FROM stock_returns WHERE code = {_BUSIEST}""")

TICKER_ANOMALY_FLAGS_SQL = C.with_sql(
    C.STOCK_ANOMALIES_SQL,
    f"""SELECT seq, time AS x,
               CASE WHEN num_of_std_away IS NOT NULL THEN
                 (CASE WHEN percent_change > 0 THEN '+' ELSE '-' END)
                 || CAST(CAST(trunc(num_of_std_away) AS BIGINT) AS VARCHAR) END AS title,
               percent_change AS text
        FROM stock_anomalies WHERE code = {_BUSIEST}""")

PRICE_SERIES_EXPORT_SQL = C.with_sql(
    C.STOCK_RETURNS_SQL,
    """SELECT code, CAST(to_timestamp(time / 1000.0) AS DATE) AS day,
              list({'time': time, 'price': ask_price} ORDER BY time, seq) AS points
       FROM stock_returns GROUP BY 1, 2""")
