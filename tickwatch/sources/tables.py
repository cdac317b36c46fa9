"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.  Every
reader declares its schema, so scans never infer and column pruning / filter pushdown
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.sources import schemas

TABLE_SCHEMAS = {
    "stock_feed": schemas.FEED,
    "forex_feed": schemas.FEED,
    "nasdaq_companies": schemas.COMPANIES,
    "stock_distributions": schemas.SNAPSHOTS,
    "forex_channels": schemas.CHANNELS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal a scan over the cores by message when it arrives in fewer splits than cores.

    A feed landed as one file with one row group is read by one task, and the JSON
    decoding that follows would run single-threaded.  Large feeds arrive in many splits
    and are returned unchanged, so this never adds a shuffle where the scan is already
    parallel.  Rows are dealt by a key, as round-robin would first sort each split in memory.
    (Decoding parses above this point, see ``decoding.parsed_once``.)
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "msg_id")
    return df


def stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, data_dir, "stock_feed"))


def forex_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, data_dir, "forex_feed"))


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nasdaq_companies")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_distributions")


def channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forex_channels")


# Company list as published in CSV form: a header row, then one company per line.
COMPANY_CSV_COLUMNS = ["Symbol", "Name", "LastSale", "MarketCap", "IPOyear", "Sector", "industry"]


def companies_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a company-list CSV into the company table shape.

    Every column is read as text with a declared schema (no inference pass) and numbers
    are converted with ``try_cast``, so a malformed value becomes NULL instead of failing
    the read.  row_no follows file order (increasing, not necessarily contiguous), which
    is what position-based watch lists need.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in COMPANY_CSV_COLUMNS])
    raw = spark.read.csv(path, header=True, schema=text, enforceSchema=False)
    return raw.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col("Symbol").alias("symbol"),
        F.col("Name").alias("name"),
        F.col("LastSale").try_cast("double").alias("last_sale"),
        F.col("MarketCap").try_cast("double").alias("market_cap"),
        F.col("IPOyear").try_cast("int").alias("ipo_year"),
        F.col("Sector").alias("sector"),
        F.col("industry").alias("industry"),
    )
