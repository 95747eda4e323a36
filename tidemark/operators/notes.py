"""The latest note about an asset, beside each of its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ids import asset_number_value

#: An asset's rows are cut into spans of this many seconds, so that a busy asset
#: is spread over many tasks.
SPAN_SECONDS = 6 * 3600


def readings_with_notes(events: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Every reading with the latest note of its asset up to its own second.

    A note is any description. Of different notes of one second the greatest
    counts. Ids count by numeric value; rows without a numeric id or a time are
    left out, and repeated rows stay. ``note`` and ``note_ts`` are NULL before the
    asset's first note.

    The latest note is found inside each span of time; where a span has none up
    to a row, the last one of the spans before it is taken. Only one row per
    asset and span is needed for that.
    """
    noted = F.when(F.col("Description").isNotNull(), F.struct("EventTs", "Description"))
    rows = events.select(
        asset_number_value("AssetNumber").alias("asset"),
        "EventTs",
        "Value",
        F.floor(F.col("EventTs") / span_seconds).alias("span"),
        noted.alias("noted"),
    ).where(F.col("asset").isNotNull() & F.col("EventTs").isNotNull())
    up_to_now = Window.partitionBy("asset", "span").orderBy("EventTs").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("asset").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("asset", "span").agg(F.max("noted").alias("last"))
    spans = spans.select("asset", "span", F.max("last").over(before).alias("earlier"))
    latest = F.coalesce("own", "earlier")
    return (
        rows.withColumn("own", F.max("noted").over(up_to_now))
        .join(spans, ["asset", "span"])
        .select("asset", "EventTs", "Value", latest["Description"].alias("note"), latest["EventTs"].alias("note_ts"))
    )
