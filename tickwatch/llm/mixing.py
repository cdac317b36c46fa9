"""Mix sources to target weights by rounding fractional copies in dependent pairs.

Each source should give a target number of words, so each of its documents should be taken
a fractional number of times.  Pivotal rounding settles the fractions: of two documents,
one hands words to the other, by a random choice that keeps both expectations, until one
of them is taken wholly or not at all.  The words of the pair do not change, so a source
misses its target by no more than the last document left.  Pairs are settled within small
groups; what is left of each goes on to the next level of a reduction tree.  At the root the
last document is rounded, and settled ones are exchanged while that brings the source
nearer to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.common import stored, table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 32
ROOT = 512
STEPS = 1 << 30


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """``(source, n, source_size, target)`` from ``(source, size)`` rows.

    Sources in code point order, null last, take the weights in turn and share the total.
    Where a target would pass ``most`` times its source, it stops there and the others take
    the rest by weight.  Works on one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("limit_rate", F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    cycle = F.array(*map(F.lit, weights))
    rate = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
            / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("source_size"))
            .withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("limit_rate", F.col("limit") / F.col("weight"))
            .withColumn("rate", rate)
            .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("limit_rate") * (1 + 1e-12), F.col("rate")))
                        .over(whole))
            .select("source", "n", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("rate") * F.col("weight")).alias("target")))


def _settle(state: Column, row: Column) -> Column:
    """Pair the open document with the next one and settle one of the two.

    ``part`` is how many words of a document the mix takes, from none to ``size``.
    """
    held = state["held"]
    a, b = held["part"], row["part"]
    room_a, room_b = held["size"] - a, row["size"] - b
    gain, loss = F.least(room_a, b), F.least(a, room_b)
    draw = F.pmod(F.xxhash64(held["doc_id"], row["doc_id"], held["size"]), F.lit(STEPS)) / F.lit(float(STEPS))
    up = draw * (gain + loss) < loss

    def put(open_row: Column, part: Column, closed: Column, extra: int) -> Column:
        return F.struct(open_row.withField("part", part).alias("held"),
                        F.array_append(state["closed"], closed.withField("part", extra * closed["size"].cast("double")))
                        .alias("closed"))

    return (F.when(held.isNull(), F.struct(row.alias("held"), state["closed"].alias("closed")))
            .when(up & (room_a <= b), put(row, b - room_a, held, 1))
            .when(up, put(held, a + b, row, 0))
            .when(a <= room_b, put(row, a + b, held, 0))
            .otherwise(put(held, a - room_b, row, 1)))


def _landed(closed: Column, held: Column) -> Column:
    """All rows of a root group, with the last one rounded and the words it misses made up."""
    whole = F.when(2 * held["part"] >= held["size"], held["size"]).otherwise(0).cast("double")
    start = F.struct((whole - held["part"]).alias("gap"), F.array(held.withField("part", whole)).alias("closed"))

    def exchange(state: Column, row: Column) -> Column:
        part, size = row["part"], row["size"].cast("double")
        better = F.when(part > 0, size < 2 * state["gap"]).otherwise(size < -2 * state["gap"])
        now = F.when(better, size - part).otherwise(part)
        return F.struct((state["gap"] + now - part).alias("gap"),
                        F.array_append(state["closed"], row.withField("part", now)).alias("closed"))

    return F.aggregate(closed, start, exchange)["closed"]


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many words of each document the mix takes, as whole copies of the document.

    ``docs`` has ``doc_id``, ``source`` and ``size``; other columns are ignored.  Gives for
    each row ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of the source)
    and ``taken``, at most ``most`` times the size.  The same rows give the same mix.
    Documents without words take none; rows that repeat an id are settled one by one.
    """
    rows = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sources = stored(source_targets(rows, weights, most), "sources")
    largest = sources.agg(F.max("n")).first()[0] or 0
    known = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    copies = F.least(F.lit(float(most)), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                     .otherwise(0.0))
    open_rows = known.select(
        "doc_id", "source", "size", "source_size", "target", "n", F.floor(copies).alias("copies"),
        ((copies - F.floor(copies)) * F.col("size")).alias("part"))
    item = "struct<size:bigint,doc_id:bigint,part:double,copies:bigint>"
    start = F.struct(F.lit(None).cast(item).alias("held"), F.array().cast(f"array<{item}>").alias("closed"))
    of_source = ["source", "source_size", "target"]
    groups = F.when(F.col("n") <= ROOT, 1).otherwise(F.ceil(F.col("n") / GROUP)).cast("long")
    settled, level = None, 0
    while True:
        paired = (open_rows.withColumn("groups", groups)
                  .withColumn("group", F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.col("groups")))
                  .groupBy(*of_source, "groups", "group")
                  .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "part", "copies")), asc=False)
                       .alias("rows"))
                  .select(*of_source, "groups", F.aggregate("rows", start, _settle).alias("out")))
        paired = stored(paired.select(
            *of_source, "groups", "out.held", F.when(F.col("groups") > 1, F.col("out.closed"))
            .otherwise(_landed(F.col("out.closed"), F.col("out.held"))).alias("closed")), "mixing")
        closed = paired.select(*of_source, F.inline("closed"))
        settled = closed if settled is None else settled.unionByName(closed)
        if largest <= ROOT:
            break
        open_rows = paired.where("groups > 1").select(*of_source, F.col("groups").alias("n"), "held.*")
        largest, level = -(-largest // GROUP), level + 1
    return settled.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.round("part").cast("long")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: each row as often as the mix takes it, with the same columns.

    Documents without words are left out, as no target counts them.  Ids can be null or
    repeated: rows are known by a hash of id and text, and rows of one hash by their order.
    """
    key = F.xxhash64("doc_id", "text")
    sized = docs.select(F.struct("*").alias("row"), "source", key.alias("_key"),
                        word_count(F.col("text")).alias("_size")).where("_size > 0")
    mixed = mix(sized.select(F.col("_key").alias("doc_id"), "source", F.col("_size").alias("size")))
    times = (mixed.groupBy(F.col("doc_id").alias("_key"))
             .agg(F.sort_array(F.collect_list(F.struct("source", "size", F.expr("cast(taken div size as int)").alias("times"))))
                  .alias("_times")))
    same = Window.partitionBy("_key").orderBy("source", "_size")
    taken = F.get("_times", F.col("_nth") - 1)["times"]
    return (sized.withColumn("_nth", F.row_number().over(same)).join(times, "_key").where(taken > 0)
            .select("row", F.explode(F.sequence(F.lit(1), taken))).select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, in words."""
    docs = table(spark, data_dir, "documents", "doc_id", "source", "text")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")
