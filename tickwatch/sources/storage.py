"""Writers for the stored tables: parts replaced by new versions, atomic publication, JDBC.

All writes run on the executors; no rows pass through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.functions.timecols import utc_date

# The JDBC driver bundled with Spark; the web front end's database is reached through the
# same writer with its own URL and driver.
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Fail the write job on the first row where any of ``cols`` is NULL.

    The check is a projection evaluated inside the write itself, not an extra pass.
    """
    checked = {c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{c} is null")))
               .otherwise(F.col(c)) for c in cols}
    return df.withColumns(checked)


def quote_date(time_ms: Column) -> Column:
    """UTC date partition value of an epoch-ms quote time (NULL when out of range)."""
    return utc_date(time_ms)


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system, path object and JVM view for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def input_bytes(df: DataFrame) -> int:
    """Size of the stored files that ``df`` reads; 0 when it reads none."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data), recursively."""
    fs, hpath, _ = filesystem(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that hold data."""
    fs, hpath, _ = filesystem(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if "=" in n]


def replace_part(df: DataFrame, path: str, column: str, value: object, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``df`` as all that the table at ``path`` holds where ``column`` is ``value``.

    The rows are written aside and renamed into place as the part's next version, so a rerun,
    or a run after one that stopped, leaves each row once and deletes nothing.  AQE splits a
    large value of ``partition_by`` (a busy day) over many tasks.
    """
    spark = df.sparkSession
    staged, part = f"{path}/_staging/{uuid.uuid4().hex}", f"{path}/{column}={value}"
    df.drop(column).hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(staged)
    fs, folder, jvm = filesystem(spark, part)
    fs.mkdirs(folder)
    number = 1 + max((int(n.split("=")[1]) for n in _folders(spark, part)), default=0)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(f"{part}/version={number}")):
        raise RuntimeError(f"could not store {part}")


def read_parts(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The newest version of each part of a table written by ``replace_part``."""
    newest = []
    for part in _folders(spark, path):
        versions = _folders(spark, f"{path}/{part}")
        if versions:
            newest.append(f"{path}/{part}/{max(versions, key=lambda n: int(n.split('=')[1]))}")
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*newest).drop("version")


def publish_version(spark: SparkSession, root: str, df: DataFrame, label: str,
                    partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root`` and switch readers to it.

    The rows go to a fresh version folder.  Only after that write has committed is a
    one-line pointer naming it written aside and renamed into ``<root>/pointers``, so a
    reader resolving the newest pointer sees either the old or the new version, never a
    mix.  Pointers are numbered in the order of publication; ``label`` only names the
    version's folder.  Nothing is deleted.  Returns the version folder.
    """
    version = f"{root}/versions/{label}-{uuid.uuid4().hex}"
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(version)
    fs, pointers, jvm = filesystem(spark, f"{root}/pointers")
    path = jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(pointers)
    staged = path(f"{root}/_staging/{uuid.uuid4().hex}")
    out = fs.create(staged, False)
    out.write(bytearray((version + "\n").encode("utf-8")))
    out.close()
    number = 1 + max((int(s.getPath().getName().split("-")[0]) for s in fs.listStatus(pointers)), default=0)
    if not fs.rename(staged, path(f"{root}/pointers/{number:012d}-{uuid.uuid4().hex}")):
        raise RuntimeError(f"could not publish {version}")
    return version


def is_published(spark: SparkSession, root: str) -> bool:
    """Whether the table at ``root`` has a published version."""
    fs, pointers, _ = filesystem(spark, f"{root}/pointers")
    return fs.exists(pointers) and len(fs.listStatus(pointers)) > 0


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest published version of the table at ``root``.

    With ``schema`` a partitioned version without rows can be read too.
    """
    fs, pointers, _ = filesystem(spark, f"{root}/pointers")
    newest = max(s.getPath().toString() for s in fs.listStatus(pointers))
    version = spark.read.text(newest).first()[0].strip()
    return (spark.read.schema(schema) if schema else spark.read).parquet(version)


def publish_keyed(messages: DataFrame, target: str, partitions: int | None = None,
                  fmt: str = "json", options: dict[str, str] | None = None) -> None:
    """Write (key, value) messages keyed by ``key``, like a keyed topic.

    For a folder (``fmt`` json or parquet) the files follow each other by key and seq.  A key
    with many messages spans several neighbouring files, written by as many tasks, and stays
    in order across them.  The folder must not exist yet.  ``partitions`` defaults to the
    session's shuffle partitions.  With ``fmt="kafka"`` the rows go to the topic named in
    ``options`` (requires the Kafka connector on the classpath).
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").options(**(options or {}))
         .save())
        return
    ranges = [partitions] if partitions else []
    (messages.repartitionByRange(*ranges, "key", "seq").sortWithinPartitions("key", "seq")
     .write.mode("errorifexists").options(**(options or {})).format(fmt).save(target))


def jdbc_append(df: DataFrame, url: str, table: str, driver: str = DERBY_DRIVER,
                column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table from the executors (creates it when absent)."""
    w = (df.write.format("jdbc").option("url", url).option("dbtable", table)
         .option("driver", driver).option("batchsize", batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode("append").save()


def jdbc_read(spark: SparkSession, url: str, table: str, driver: str = DERBY_DRIVER,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a database table; with a numeric partition column, in parallel ranges.

    Filters and column selections on the result are pushed into the database query.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("driver", driver))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or spark.sparkContext.defaultParallelism))
    return reader.load()
