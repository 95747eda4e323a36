"""Synthetic asset readings: one row a second, for demos and load tests.

Every row is computed from its own second offset, so the table is the same
however Spark partitions ``range``, and generation scales out with the
cluster. Random draws come from an MD5 of (seed, stream, offset) rather than
``rand``, whose sequence depends on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Note written on every 13th second of each hour, followed by the asset id.
COMMENT_PREFIX = "Sampled by hand at asset "
COMMENT_EVERY_SECONDS = 13
SECONDS_PER_HOUR = 3600
_TWO_TO_32 = float(2**32)


def uniform_draw(seed: int, stream: str, offset: Column) -> Column:
    """A repeatable draw in [0, 1) from the first 32 bits of an MD5 digest."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stream), offset.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_TWO_TO_32)


def generate_readings(
    spark: SparkSession,
    start: dt.datetime = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc),
    hours: int = 100,
    first_asset: int = 15820,
    asset_count: int = 140,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``hours`` hours of readings from ``start``, one a second.

    Each second picks an asset uniformly from ``first_asset`` onwards
    (``asset_count`` ids) and a value uniformly in [0, 1); every 13th second
    of each hour carries a note naming the asset. Columns match the events
    table's reading fields, so ``write_landing`` lands them as hourly files.
    """
    start_utc = start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
    start_epoch = int(start_utc.timestamp())
    offset = F.col("id")
    asset = (F.lit(first_asset) + F.floor(uniform_draw(seed, "asset", offset) * asset_count)).cast("string")
    seconds = F.lit(start_epoch) + offset
    note = F.when(
        F.pmod(offset, F.lit(SECONDS_PER_HOUR)) % COMMENT_EVERY_SECONDS == 0,
        F.concat(F.lit(COMMENT_PREFIX), asset),
    )
    rows = spark.range(0, int(hours) * SECONDS_PER_HOUR, numPartitions=partitions)
    return rows.select(
        asset.alias("AssetNumber"),
        seconds.alias("EventTs"),
        F.timestamp_seconds(seconds).alias("EventDate"),
        uniform_draw(seed, "value", offset).alias("Value"),
        note.alias("Description"),
    )
