"""Data-quality reports over the append-only events table and the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.sources.landing import landing_file_list


def directory_date_mismatch(events: DataFrame) -> DataFrame:
    """Events whose own UTC date differs from the directory they landed under.

    Late readings appear when they cross midnight; rows without a date key
    never do. A pure filter with all nine columns, repeats kept.
    """
    directory_key = F.col("IngestYear") * 10_000 + F.col("IngestMonth") * 100 + F.col("IngestDay")
    return events.where(F.col("DateKey").isNotNull() & (F.col("DateKey") != directory_key))


def repeated_readings(events: DataFrame) -> DataFrame:
    """Readings stored more than once, with how many rows hold each.

    Grouping treats NULL as equal to NULL and compares text exactly. The
    directory columns play no part, so a resent file's rows count as copies
    of the original's. The partial count collapses copies inside each task
    before the shuffle, so even a reading repeated millions of times moves as
    one row per task.
    """
    keys = ["AssetNumber", "EventTs", "Value", "Description"]
    return (
        events.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def null_field_report(events: DataFrame) -> DataFrame:
    """Per landing directory day: rows, and rows whose asset, time or value is NULL."""
    return events.groupBy("IngestYear", "IngestMonth", "IngestDay").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("AssetNumber").isNull()).alias("null_asset"),
        F.count_if(F.col("EventTs").isNull()).alias("null_ts"),
        F.count_if(F.col("Value").isNull()).alias("null_value"),
    )


def landing_partitions(spark, root: str, readings: DataFrame) -> DataFrame:
    """Files and data lines in each year/month/day directory of the landing zone.

    Files are counted from a listing, so header-only files count; lines are
    counted from the readings of the same root. Both sides are aggregated to
    one row per directory before they are joined.
    """
    files = landing_file_list(spark, root).groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("files")
    )
    rows = readings.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(rows, ["year", "month", "day"], "left").select(
        "year", "month", "day", "files", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def asset_daily_extremes(events: DataFrame) -> DataFrame:
    """Per asset and UTC day: rows, readings, least, greatest and mean reading.

    A sensor stuck on one value shows least equal to greatest; a spike or a
    sentinel such as -999 shows at either end. Readings counts the non-NULL
    values among the day's rows. All five aggregates combine map-side.
    """
    return events.groupBy(F.col("AssetNumber"), utc_date("EventDate").alias("Date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("Value").alias("readings"),
        F.min("Value").alias("min_value"),
        F.max("Value").alias("max_value"),
        F.avg("Value").alias("avg_value"),
    )


def late_reading_lag(events: DataFrame) -> DataFrame:
    """Per landing directory day, how many rows are 0, 1, 2, ... days late.

    ``lag_days`` is the directory's date minus the row's own UTC date: 0 for
    rows landed on their own day, positive for late rows, negative for rows
    dated after their directory. Rows without a time are left out. This is
    the distribution a watermark for late data would be chosen from.
    """
    directory_date = F.make_date(F.col("IngestYear"), F.col("IngestMonth"), F.col("IngestDay"))
    return (
        events.where(F.col("EventDate").isNotNull())
        .groupBy(
            "IngestYear",
            "IngestMonth",
            "IngestDay",
            F.datediff(directory_date, utc_date("EventDate")).alias("lag_days"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )
