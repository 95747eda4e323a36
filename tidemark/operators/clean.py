"""Turn landed readings into the cleaned events shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_to_date_key, epoch_to_timestamp


def clean_events(df: DataFrame) -> DataFrame:
    """Landed readings (7 columns) to events (9 columns), one row per row.

    ``EventDate`` is the instant ``Ts`` seconds after the epoch and
    ``DateKey`` its UTC date as yyyyMMdd; both are NULL when ``Ts`` is. The
    directory values are renamed, not recomputed, so a late reading keeps the
    day it landed under. A single projection, shared by the batch and the
    streaming path; nothing is filtered or de-duplicated.
    """
    ts = F.col("Ts")
    return df.select(
        F.col("AssetNumber"),
        ts.alias("EventTs"),
        epoch_to_timestamp(ts).alias("EventDate"),
        epoch_to_date_key(ts).alias("DateKey"),
        F.col("Value"),
        F.col("Description"),
        F.col("year").alias("IngestYear"),
        F.col("month").alias("IngestMonth"),
        F.col("day").alias("IngestDay"),
    )
