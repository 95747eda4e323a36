"""Readings that can be relied on, and the rows that cannot be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import asset_number_value
from tidemark.functions.time import epoch_to_timestamp


def _usable() -> Column:
    return (
        asset_number_value("AssetNumber").isNotNull() & F.col("EventTs").isNotNull() & F.col("Value").isNotNull()
    )


def trusted_readings(events: DataFrame) -> DataFrame:
    """Every distinct reading once, under the number of its asset.

    ``copies`` counts the rows that hold the reading, in whatever directory
    they landed. Readings of one second that differ in value or description
    all stay, and values are not judged.
    """
    return (
        events.where(_usable())
        .groupBy(asset_number_value("AssetNumber").alias("asset"), "EventTs", "Value", "Description")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("asset", "EventTs", epoch_to_timestamp("EventTs").alias("EventDate"), "Value", "Description", "copies")
    )


def unusable_readings(events: DataFrame) -> DataFrame:
    """The rows without a numeric asset id, a time or a value, unchanged."""
    return events.where(~_usable())
