"""Each asset's usual range of readings per month, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import asset_number_value
from tidemark.functions.time import epoch_to_utc_date

#: Values that a daily summary keeps, each standing for an equal part of the day's
#: readings. They put a rank off by at most half such a part, 0.25 %.
SUMMARY_VALUES = 200

#: Accuracy of the sketch that finds those values: a rank is off by about 0.05 %.
SKETCH_ACCURACY = 2_000


def daily_summaries(events: DataFrame) -> DataFrame:
    """Per asset and UTC day the number of readings and ``SUMMARY_VALUES`` evenly ranked ones.

    Ids count by numeric value. Rows without a numeric id, a time or a value are
    left out; repeated rows count. A time outside the range of timestamps has a
    NULL day. The sketches combine before the shuffle, so a busy asset's day
    costs no more memory than a quiet one's.
    """
    ranks = [(i + 0.5) / SUMMARY_VALUES for i in range(SUMMARY_VALUES)]
    return (
        events.select(asset_number_value("AssetNumber").alias("asset"), "EventTs", "Value")
        .dropna()
        .groupBy("asset", epoch_to_utc_date("EventTs").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("Value", ranks, SKETCH_ACCURACY).alias("ranked"),
        )
    )


def monthly_value_bands(summaries: DataFrame) -> DataFrame:
    """Per asset and month the readings and the values below which 5, 50 and 95 % of them lie.

    ``summaries`` are stored ``daily_summaries``. A day may have several, such as
    one for each delivery of its readings: they add up. Every value returned is a
    reading of that month, and its rank is off by less than 1 % of the month's
    readings.
    """
    month = F.date_from_unix_date(F.unix_date("day") - F.dayofmonth("day") + 1)
    # A value stands for readings / SUMMARY_VALUES rows; whole numbers keep the sums exact.
    values = (
        summaries.select("asset", month.alias("month"), "readings", F.explode("ranked").alias("value"))
        .groupBy("asset", "month", "value")
        .agg(F.sum("readings").alias("weight"))
    )
    group = Window.partitionBy("asset", "month")
    up_to = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = values.select(
        "asset", "month", "value", F.sum("weight").over(up_to).alias("below"), F.sum("weight").over(group).alias("all")
    )

    def at(percent: int) -> Column:
        return F.min(F.when(F.col("below") * 100 >= F.col("all") * percent, F.col("value")))

    return placed.groupBy("asset", "month").agg(
        F.expr(f"max(all) div {SUMMARY_VALUES}").alias("readings"),
        at(5).alias("p05"),
        at(50).alias("p50"),
        at(95).alias("p95"),
    )
