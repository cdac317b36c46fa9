"""Front-end tables built from stored prices and anomalies, and files that follow an order."""

from pyspark.sql import functions as F
from tickwatch.sources import schemas, storage


def test_a_busy_symbol_is_published_by_many_tasks_in_order(spark, tmp_path):
    messages = spark.range(6000, numPartitions=3).select(
        F.hash("id").cast("bigint").alias("seq"), F.when(F.col("id") % 3 == 0, "BUSY").otherwise(
            F.concat(F.lit("S"), F.col("id") % 40)).alias("key"), F.lit("{}").alias("value"))
    target = str(tmp_path / "topic")
    storage.publish_keyed(messages, target, partitions=12, fmt="parquet")
    found = (spark.read.parquet(target).withColumn("file", F.input_file_name()).where("key = 'BUSY'")
             .groupBy("file").agg(F.min("seq").alias("low"), F.max("seq").alias("high")).orderBy("file").collect())
    assert len(found) > 2
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
