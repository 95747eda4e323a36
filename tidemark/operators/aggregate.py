"""Counts and time-bucketed means over the events table.

Every aggregate here is algebraic (count, min, max, mean), so Spark computes
partial results inside each scan task and shuffles one row per group and
task. A hot asset therefore costs no more shuffle than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date, utc_hour_start
from tidemark.operators.select import for_asset_numeric, for_max_asset


def row_count(df: DataFrame, name: str = "events") -> DataFrame:
    """One row: the number of rows, NULLs and repeats included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def max_asset(events: DataFrame, asset: str = "AssetNumber") -> DataFrame:
    """One row: the greatest asset id in string (code point) order, or NULL."""
    return events.agg(F.max(asset).alias("max_asset"))


def daily_average(events: DataFrame) -> DataFrame:
    """Mean reading per asset per UTC day, ordered by day then asset.

    Asset ids group as exact text. A NULL id or date forms its own group;
    the mean skips NULL readings and is NULL when a group has none.
    """
    return (
        events.groupBy(F.col("AssetNumber"), utc_date("EventDate").alias("Date"))
        .agg(F.avg("Value").alias("AvgValue"))
        .orderBy(F.col("Date").asc_nulls_first(), F.col("AssetNumber").asc_nulls_first())
    )


def _hourly(events: DataFrame) -> DataFrame:
    return events.groupBy(
        F.col("AssetNumber"), utc_hour_start("EventDate").alias("EventDateHour")
    ).agg(F.avg("Value").alias("AverageValue"))


def hourly_average(events: DataFrame, key: int = 15820) -> DataFrame:
    """Mean reading per UTC hour of the asset whose id is the numeral ``key``.

    Each spelling of the id keeps its own groups; hours without readings
    have no row. Ordered by hour, NULLs first.
    """
    return _hourly(for_asset_numeric(events, key)).orderBy(F.col("EventDateHour").asc_nulls_first())


def max_asset_hourly_average(events: DataFrame) -> DataFrame:
    """The hourly series of the asset with the greatest id, in one plan."""
    return _hourly(for_max_asset(events)).orderBy(F.col("EventDateHour").asc_nulls_first())


def hourly_average_all_assets(events: DataFrame) -> DataFrame:
    """Mean reading per asset per UTC hour over the whole table.

    For any numeric key, the rows whose id is a numeral of that key equal
    ``hourly_average`` for the key. Unordered: it feeds further work.
    """
    return _hourly(events)
