"""Deepest fall of each trading day, and whether its holders were warned before the bottom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import prices as P
from tickwatch.functions import timecols as TC
from tickwatch.operators.bars import BAR_MS


def deepest_falls(bars: DataFrame, tz: str = TC.MARKET_TZ) -> DataFrame:
    """Per code and local day, the deepest fall from one bar's close to a later, lower one.

    Of equally deep falls the earliest trough counts, then the latest peak.  A day without a
    fall gives no row.  A window holds the bars of one code and day, however many quotes
    they condense.
    """
    earlier = Window.partitionBy("code", "day").orderBy("bar_start").rowsBetween(Window.unboundedPreceding, -1)
    falls = (bars.withColumn("day", TC.local_date(F.col("bar_start"), tz)).where("day is not null")
             .withColumn("peak", F.max(F.struct("close", "bar_start")).over(earlier)).where("close < peak.close")
             .withColumn("fall_percent", P.percent_change(F.col("close"), F.col("peak.close"))))
    fall = F.struct("fall_percent", F.col("bar_start").alias("trough_time"), F.col("close").alias("trough_price"),
                    F.col("peak.bar_start").alias("peak_time"), F.col("peak.close").alias("peak_price"))
    return (falls.groupBy("code", "day").agg(F.min(fall).alias("fall"))
            .select("code", "day", *[f"fall.{c}" for c in
                                     ("peak_time", "peak_price", "trough_time", "trough_price", "fall_percent")]))


def with_warnings(falls: DataFrame, alerts: DataFrame, width_ms: int = BAR_MS) -> DataFrame:
    """Add the first downward alert between the end of the peak's bar and that of the trough's.

    An alert counts if its quote came after the peak's bar and it was raised before the
    trough's bar was over.  Falls and alerts are few: at most one fall per code and day.
    """
    down = alerts.where("direction = 'down'").select(
        F.col("code").alias("_code"), F.struct("time", "seq", "alert_price", "batch_start").alias("alert"))
    meets = ((F.col("code") == F.col("_code")) & (F.col("alert.time") >= F.col("peak_time") + width_ms)
             & (F.col("alert.batch_start") < F.col("trough_time") + width_ms))
    first = falls.join(down, meets, "left").groupBy(*falls.columns).agg(F.min("alert").alias("alert"))
    return first.select(*falls.columns, F.col("alert.seq").alias("alert_seq"), F.col("alert.alert_price").alias("alert_price"),
                        P.percent_change(F.col("trough_price"), F.col("alert.alert_price")).alias("loss_after_alert"))
