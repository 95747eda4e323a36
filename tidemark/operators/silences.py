"""Hours in which an asset sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import asset_number_value
from tidemark.functions.time import SECONDS_PER_HOUR


def asset_silences(events: DataFrame) -> DataFrame:
    """Each unbroken run of UTC hours without a row of an asset.

    One row per run: ``silent_from`` (its first hour), ``silent_until`` (the
    next hour with a row, NULL while the asset is still silent) and ``hours``.
    A run that is still open ends with the last hour in which any asset has a
    row. Ids count by numeric value; rows without a time or a numeric id play
    no part. Rows collapse to one per asset and hour before the window, so a
    busy asset costs as little as a quiet one.
    """
    second = F.unix_seconds("EventDate")
    heard = (
        events.select(
            asset_number_value("AssetNumber").alias("asset"),
            (second - F.pmod(second, F.lit(SECONDS_PER_HOUR))).alias("hour"),
        )
        .where(F.col("asset").isNotNull() & F.col("hour").isNotNull())
        .distinct()
    )
    end = heard.agg(F.max("hour") + SECONDS_PER_HOUR).scalar()
    following = F.lead("hour").over(Window.partitionBy("asset").orderBy("hour"))
    gap = (F.coalesce("next", end) - F.col("hour")) / SECONDS_PER_HOUR
    return (
        heard.select("asset", "hour", following.alias("next"))
        .select("asset", "hour", "next", (gap.cast("long") - 1).alias("hours"))
        .where("hours > 0")
        .select(
            "asset",
            F.timestamp_seconds(F.col("hour") + SECONDS_PER_HOUR).alias("silent_from"),
            F.timestamp_seconds("next").alias("silent_until"),
            "hours",
        )
    )
