"""Open, high, low and close prices per symbol and bar, and moves against the market's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators import baselines as B
from tickwatch.operators.returns import mid_and_spread
from tickwatch.operators.sequence import deal

BAR_MS = 300_000


def price_bars(quotes: DataFrame, width_ms: int = BAR_MS) -> DataFrame:
    """One row per code and bar with a positive mid price; empty bars give none.

    Quotes are ordered by (time, seq).  Copies of a message are dropped in the shuffle that
    brings a bar together, so a symbol is spread over as many tasks as it has bars.
    """
    placed = mid_and_spread(quotes).where("mid_price > 0").select(
        "code", TC.floor_to(F.col("time"), width_ms).alias("bar_start"), "time", "seq", "mid_price")
    first = F.struct("time", "seq", "mid_price")
    return (deal(placed, "code", "bar_start").dropDuplicates(["code", "bar_start", "seq"])
            .groupBy("code", "bar_start")
            .agg(F.min(first)["mid_price"].alias("open"), F.max("mid_price").alias("high"),
                 F.min("mid_price").alias("low"), F.max(first)["mid_price"].alias("close"),
                 F.count(F.lit(1)).alias("quotes")))


def wider_bars(bars: DataFrame, width_ms: int) -> DataFrame:
    """Bars of a multiple of the width of ``bars``, from these alone."""
    return (bars.groupBy("code", TC.floor_to(F.col("bar_start"), width_ms).alias("wide_start"))
            .agg(F.min_by("open", "bar_start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "bar_start").alias("close"), F.sum("quotes").alias("quotes"))
            .withColumnRenamed("wide_start", "bar_start"))


def market_moves(bars: DataFrame) -> DataFrame:
    """Change of each close against the code's previous bar, and its excess over the market's.

    The market's change is the median over all codes with a bar at that time: each bar has one
    value per code at most, however many quotes it holds.
    """
    series = Window.partitionBy("code").orderBy("bar_start")
    change = P.percent_change(F.col("close"), F.lag("close").over(series))
    moves = bars.select("code", "bar_start", change.alias("percent_change")).where("percent_change is not null")
    market = moves.groupBy("bar_start").agg(F.median("percent_change").alias("market_change"))
    return moves.join(market, "bar_start").withColumn("excess_change", F.col("percent_change") - F.col("market_change"))


def outside_market(moves: DataFrame, k: float = P.DEFAULT_K, min_samples: int = B.MIN_SAMPLES) -> DataFrame:
    """Moves whose excess lies strictly outside their code's own band of excess changes."""
    fitted = B.fit_baselines(moves, 0, min_samples, "excess_change").select("code", "mean", "stdev")
    excess, mean, stdev = F.col("excess_change"), F.col("mean"), F.col("stdev")
    return (moves.join(fitted, "code")
            .where(P.outside_band(excess, P.lower_limit(mean, stdev, k), P.upper_limit(mean, stdev, k)))
            .select("code", "bar_start", "percent_change", "market_change", "excess_change",
                    P.score(excess, stdev).alias("num_of_std_away")))
