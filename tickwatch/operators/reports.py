"""Read-side reports of the dashboard: filters, rollups, company details, chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import labels as L
from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators.sequence import DEFAULT_BUCKET_MS, deal, number_in_sequence

# Dashboard defaults: the form offers intensities 3 to 10.
DEFAULT_INTENSITY = 3.0


def recent(anomalies: DataFrame, since_ms: int, intensity: float = DEFAULT_INTENSITY) -> DataFrame:
    """Anomalies with time > since and score > intensity, both strict; NULL scores fail."""
    return anomalies.filter((F.col("time") > F.lit(since_ms))
                            & (F.col("num_of_std_away") > F.lit(intensity)))


def rollup(anomalies: DataFrame, *extra: str) -> DataFrame:
    """Per code (and ``extra`` columns): x = sum of change, y = sum of signed score, z = count (bubble axes)."""
    signed = P.signed_score(F.col("num_of_std_away"), F.col("percent_change"))
    return (anomalies.groupBy("code", *extra)
            .agg(F.sum("percent_change").alias("x"), F.sum(signed).alias("y"),
                 F.count("*").alias("z")))


def company_directory(companies: DataFrame) -> DataFrame:
    """One row per symbol; a symbol listed again is resolved by its later row.

    Rows with a NULL symbol are rejected.  The list is small and the pick is a partial
    aggregate (max_by row_no), so no window over the list is needed.
    """
    details = F.struct("name", "sector", "industry")
    return (companies.filter(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.max_by(details, F.col("row_no")).alias("d"))
            .select("symbol", "d.name", "d.sector", "d.industry"))


def with_company(rows: DataFrame, directory: DataFrame, code_col: str = "code") -> DataFrame:
    """Left-join company_name, sector and industry; NULL for unlisted codes."""
    d = (directory.select(
        F.col("symbol").alias("_symbol"), F.col("name").alias("company_name"),
        "sector", "industry"))
    return rows.join(d, F.col(code_col) == F.col("_symbol"), "left").drop("_symbol")


def distinct_industries(companies: DataFrame) -> DataFrame:
    return companies.filter(F.col("industry").isNotNull()).select("industry").distinct()


def industry_palette(companies: DataFrame) -> DataFrame:
    return distinct_industries(companies).withColumn("color", L.industry_color(F.col("industry")))


def bubbles(rolled: DataFrame, directory: DataFrame) -> DataFrame:
    """Bubble records: rollup plus company details and the industry colour, by code."""
    enriched = with_company(rolled, directory)
    return (enriched
            .select(F.col("code").alias("name"), "x", "y", "z", "company_name", "sector",
                    "industry", L.industry_color(F.col("industry")).alias("color"))
            .orderBy("name"))


def sector_rollup(anomalies: DataFrame, directory: DataFrame) -> DataFrame:
    """Per (sector, industry): distinct symbols, anomalies, rises and summed change."""
    enriched = with_company(anomalies, directory)
    return (enriched.groupBy("sector", "industry")
            .agg(F.countDistinct("code").alias("symbols"), F.count("*").alias("anomalies"),
                 F.count(F.when(F.col("percent_change") > 0, 1)).alias("up"),
                 F.sum("percent_change").alias("total_change")))


def daily_counts(anomalies: DataFrame, tz: str = TC.MARKET_TZ) -> DataFrame:
    """Anomalies per local trading date and direction; scored = non-NULL scores."""
    d = anomalies.select(
        TC.local_date(F.col("time"), tz).alias("day"),
        F.when(F.col("percent_change") > 0, "up").otherwise("down").alias("direction"),
        "num_of_std_away")
    return (d.groupBy("day", "direction")
            .agg(F.count("*").alias("n"), F.count("num_of_std_away").alias("scored")))


def anomaly_flags(anomalies: DataFrame, ticker: str | None = None) -> DataFrame:
    """Chart flags of one symbol: x = time, signed truncated score title, text = change.

    Without ``ticker`` the rows are taken as already restricted to one symbol.
    """
    one = anomalies if ticker is None else anomalies.filter(F.col("code") == F.lit(ticker))
    return (one
            .select("seq", F.col("time").alias("x"),
                    L.flag_title(F.col("percent_change"), F.col("num_of_std_away")).alias("title"),
                    F.col("percent_change").alias("text")))


def annotated_charts(prices: DataFrame, anomalies: DataFrame, codes: DataFrame) -> DataFrame:
    """Every price of the given codes, with title and text where the point is an anomaly."""
    flags = anomaly_flags(anomalies.join(codes, "code", "left_semi")).select("seq", "title", "text")
    return (prices.join(codes, "code", "left_semi").join(flags, "seq", "left")
            .select("seq", "time", "code", F.col("ask_price").alias("price"), "title", "text"))


def price_series(prices: DataFrame, ticker: str | None = None, price_col: str = "ask_price",
                 bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One symbol's stored series in (time, seq) order, numbered from 1.

    The filter on code is pushed below the numbering, so only that symbol's rows move;
    the numbering runs per time slice with running offsets, so even the busiest symbol is
    spread over many tasks.  Without ``ticker`` the rows are taken as already restricted
    to one symbol.
    """
    one = prices if ticker is None else prices.filter(F.col("code") == F.lit(ticker))
    numbered = number_in_sequence(one, ["code"], ["time", "seq"],
                                  TC.bucket_of(F.col("time"), bucket_ms), out="point_no")
    return numbered.select("point_no", "time", F.col(price_col).alias("price"))


def series_export(prices: DataFrame, price_col: str = "ask_price") -> DataFrame:
    """One ordered array of (time, price) per code and UTC day.

    A group is one symbol-day, bounded by the trading day rather than by the size of the
    whole history; entries are sorted by (time, seq) inside the array.
    """
    point = F.struct(F.col("time"), F.col("seq"), F.col(price_col).alias("price"))
    grouped = (deal(prices.withColumn("day", TC.utc_date(F.col("time"))), "code", "day")
               .groupBy("code", "day").agg(F.array_sort(F.collect_list(point)).alias("pts")))
    return grouped.select(
        "code", "day",
        F.transform("pts", lambda p: F.struct(p["time"].alias("time"),
                                              p["price"].alias("price"))).alias("points"))


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row (column names as keys), as chart and API responses use."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))
