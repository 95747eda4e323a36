"""A daily report that a stream keeps current, with what changed after it was due.

Each micro-batch adds one small table of sums per asset and day, and the report
adds these up; no earlier reading is read again. A micro-batch that runs again
after a crash writes its sums again, and the report takes one of the two. From
time to time the sums are merged, so the report reads few tables however long the
stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import storage
from tidemark.functions.time import SECONDS_PER_HOUR, epoch_to_timestamp, utc_date
from tidemark.sources.landing import read_landing_stream

DUE_HOURS = 6
MERGE_EVERY = 50
_KEY = ["AssetNumber", "Date"]
_SUMS = ["total", "readings", "first_total", "first_readings", "late_rows"]
_SCHEMA = "AssetNumber string, Date date, total double, readings long, first_total double, first_readings long, late_rows long"


def daily_sums(readings: DataFrame, due_hours: int = DUE_HOURS) -> DataFrame:
    """Sums per asset and UTC day of landed readings with ``landed_at``.

    Rows of files that landed until ``due_hours`` after the end of the day count
    as first ones, the others as late. Rows without a time are left out.
    """
    rows = readings.withColumn("Date", utc_date(epoch_to_timestamp("Ts"))).where(F.col("Date").isNotNull())
    due = (F.unix_date("Date") + 1).cast("long") * 24 * SECONDS_PER_HOUR + due_hours * SECONDS_PER_HOUR
    first = F.unix_micros("landed_at") < due * 1_000_000
    return rows.groupBy(*_KEY).agg(
        F.sum("Value").alias("total"),
        F.count("Value").alias("readings"),
        F.sum(F.when(first, F.col("Value"))).alias("first_total"),
        F.count(F.when(first, F.col("Value"))).alias("first_readings"),
        F.count_if(~first).alias("late_rows"),
    )


def _complete(spark: SparkSession, location: str, kind: str) -> dict[int, str]:
    """The first finished attempt of each ``kind=<batch>`` folder, by batch."""
    found = {}
    for name in storage.list_dir(spark, location):
        if name.startswith(f"{kind}="):
            attempts = sorted(storage.list_dir(spark, f"{location}/{name}"))
            done = [a for a in attempts if storage.exists(spark, f"{location}/{name}/{a}/_SUCCESS")]
            if done:
                found[int(name.partition("=")[2])] = f"{location}/{name}/{done[0]}"
    return found


def _sums(spark: SparkSession, location: str, last: int | None = None) -> DataFrame:
    """The sums of all micro-batches, or of those up to ``last``."""
    merged = {b: path for b, path in _complete(spark, location, "upto").items() if last is None or b <= last}
    start = max(merged, default=-1)
    batches = _complete(spark, location, "batch")
    paths = [path for b, path in batches.items() if b > start and (last is None or b <= last)]
    paths += [merged[start]] if merged else []
    if not paths:
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(*paths).groupBy(*_KEY).agg(*(F.sum(c).alias(c) for c in _SUMS))


def record_batch(readings: DataFrame, batch: int, location: str, due_hours: int = DUE_HOURS, merge_every: int = MERGE_EVERY) -> None:
    """Add the readings of a micro-batch to the report; doing so again changes nothing."""
    spark = readings.sparkSession

    def write(sums: DataFrame, kind: str) -> None:
        # An attempt never touches what another one has written.
        path = f"{location}/{kind}={batch}/{uuid.uuid4().hex}"
        sums.write.option("compression", storage.PARQUET_CODEC).parquet(path)

    write(daily_sums(readings, due_hours), "batch")
    if (batch + 1) % merge_every == 0:
        write(_sums(spark, location, batch), "upto")


def start_daily_report(
    spark: SparkSession,
    landing_root: str,
    checkpoint: str,
    location: str,
    *,
    due_hours: int = DUE_HOURS,
    query_name: str = "daily_report",
    trigger_interval: str = "15 seconds",
    available_now: bool = False,
    max_files_per_trigger: int = 100,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep the report at ``location`` current while files land under ``landing_root``.

    Read it with ``read_daily_report``. A restart on the same checkpoint goes on
    where the last run stopped. Folders before the latest ``upto=`` one are no
    longer read; the stream leaves them to the storage's own retention.
    """
    source = read_landing_stream(spark, landing_root, max_files_per_trigger=max_files_per_trigger, with_landed_at=True)
    writer = source.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.foreachBatch(lambda rows, batch: record_batch(rows, batch, location, due_hours, merge_every)).start()


def read_daily_report(spark: SparkSession, location: str) -> DataFrame:
    """Mean reading per asset and UTC day over all files processed so far.

    ``FirstAvgValue`` is the mean when the report was due and ``LateRows`` counts
    the rows that landed later. A mean over no reading is NULL.
    """

    def mean(total: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    return _sums(spark, location).select(
        *_KEY,
        mean("total", "readings").alias("AvgValue"),
        mean("first_total", "first_readings").alias("FirstAvgValue"),
        F.col("late_rows").alias("LateRows"),
    )
