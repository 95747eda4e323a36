"""Stream landed reading files into the cleaned events table.

By default the stream is stateless: each new file is parsed with the declared schema,
cleaned, grouped by asset into a few files per micro-batch, and appended by
Spark's Parquet file sink (Zstandard-compressed). The
sink and the checkpoint together give exactly-once appends: a micro-batch
is visible only once it is recorded in the sink's commit log, a restart on
the same checkpoint resumes after the last committed batch, and a batch cut
off by a stop is redone in full, never half. Each file is read once, so a
file sent again under a new name is appended again.

With a resend window the stream keeps state instead: it remembers the rows of
the files that landed within the window, and a copy of one adds no row.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tidemark import storage
from tidemark.operators.clean import clean_events
from tidemark.sources.landing import read_landing_stream
from tidemark.tables.catalog import ensure_database, ensure_table, split_table_name, table_location

log = logging.getLogger(__name__)

DEFAULT_TABLE = "silver.events"
DEFAULT_QUERY_NAME = "ingest_events"
DEFAULT_TRIGGER = "15 seconds"
DEFAULT_MAX_FILES_PER_TRIGGER = 100

# Remembered rows are kept on the executors' disks, not in their heaps.
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A stream's state lies in at most this many partitions. Each micro-batch commits every
# one of them, and each task reports figures on all of them to the driver, so the
# cost of a micro-batch grows with the square of their number.
STATE_PARTITIONS = 32
_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Tasks that look up the files of a micro-batch; by default each file has its own.
_LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _check_sink_and_checkpoint(spark: SparkSession, location: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on a sink that already holds committed batches.

    The file sink skips batch ids it has already logged, so a fresh
    checkpoint on an old table would silently drop the first batches.
    """
    sink_has_log = bool(storage.list_dir(spark, f"{location}/_spark_metadata"))
    checkpoint_has_commits = bool(storage.list_dir(spark, f"{checkpoint}/commits"))
    if sink_has_log and not checkpoint_has_commits:
        raise ValueError(
            f"table at {location} already holds streamed batches; restart it with its own "
            "checkpoint or ingest into a new table"
        )


def without_resends(readings: DataFrame, window: str) -> DataFrame:
    """Landed readings with each row once, however often it is sent within ``window``.

    Rows are copies if asset, time, value and comments are equal; NULL equals
    NULL. ``window`` is a span of ``landed_at``, such as "14 days". A row is
    remembered for that long at least and twice as long at most, so the state
    does not grow with the age of the stream.
    """
    # 0.0 and -0.0 are equal numbers, but not equal bytes.
    keyed = readings.withWatermark("landed_at", window).withColumn("_value", F.col("Value") + F.lit(0.0))
    return keyed.dropDuplicatesWithinWatermark(["AssetNumber", "Ts", "_value", "Description"]).drop("_value")


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams that start inside keep their state in RocksDB, in few partitions; the session's settings are restored."""
    partitions = min(int(spark.conf.get(_PARTITIONS_KEY)), STATE_PARTITIONS)
    return _with_settings(spark, {_STATE_STORE_KEY: _STATE_STORE, _PARTITIONS_KEY: str(partitions)})


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """While inside, streams look up the files of a micro-batch in one task a core; the session's setting is restored."""
    tasks = min(int(spark.conf.get(_LISTING_KEY)), spark.sparkContext.defaultParallelism)
    return _with_settings(spark, {_LISTING_KEY: str(tasks)})


def start_ingest(
    spark: SparkSession,
    landing_root: str,
    checkpoint: str,
    *,
    table: str = DEFAULT_TABLE,
    location: str | None = None,
    query_name: str = DEFAULT_QUERY_NAME,
    trigger_interval: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
    cluster_by_asset: bool = True,
    resend_window: str | None = None,
    source_options: dict[str, str] | None = None,
    database_location: str | None = None,
) -> StreamingQuery:
    """Start the named ingest stream from ``landing_root`` into ``table``.

    The namespace (at ``database_location``, else in the warehouse) and the
    unpartitioned table (at ``location``) are created if absent.
    Micro-batches admit at most ``max_files_per_trigger`` files and fire
    every ``trigger_interval``; with ``available_now`` the stream backfills
    every file present, in capped batches, and then stops by itself.
    Unknown source options are rejected before anything starts. Returns at
    once; the caller waits or stops.

    Each micro-batch is gathered by asset id, so an asset's rows of a batch
    sit in one file, or in a few if it is a busy one: Spark splits large
    partitions and joins small ones by their size. A clone delete of one asset
    then rewrites few files, and an exact lookup prunes the other files' row
    groups through Parquet's dictionary filter. Without ``cluster_by_asset``
    files are written as the scan splits them.

    With a ``resend_window`` such as "14 days", rows that are sent again within
    it, in the same file or another one, are stored once (see
    ``without_resends``). Files must then land with rising file times: one that
    is older than the newest by more than the window is read, but its rows are
    left out, and the stream's progress counts them as dropped by the watermark.
    The rows are dealt out by their content, so files are not gathered by asset.
    A checkpoint belongs to one choice of window or none.
    """
    source = read_landing_stream(
        spark,
        landing_root,
        max_files_per_trigger=max_files_per_trigger,
        with_landed_at=resend_window is not None,
        options=source_options,
    )
    if resend_window is not None:
        source = without_resends(source, resend_window)
    database, _ = split_table_name(table)
    if database:
        ensure_database(spark, database, database_location)
    if location is not None:
        ensure_table(spark, table, location)
    sink_location = table_location(spark, table)
    _check_sink_and_checkpoint(spark, sink_location, checkpoint)
    cleaned = clean_events(source)
    if cluster_by_asset and resend_window is None:
        cleaned = cleaned.hint("rebalance", "AssetNumber")
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .option("compression", storage.PARQUET_CODEC)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    with state_on_disk(spark) if resend_window is not None else nullcontext():
        query = writer.toTable(table)
    log.info(
        "started stream %s: %s -> %s (%s), at most %d files a batch, %s",
        query_name, landing_root, table, sink_location, max_files_per_trigger,
        "available now" if available_now else f"every {trigger_interval}",
    )
    return query


def catch_up(
    spark: SparkSession, landing_root: str, checkpoint: str, *, running: StreamingQuery | None = None, **options
) -> StreamingQuery:
    """Ingest every file present without pauses; returns the stream that follows new ones on its trigger.

    A stream on a trigger waits for its next turn after each capped micro-batch,
    so a backlog of 10,000 files takes it 100 turns. Here the micro-batches of the
    backlog, capped as ever, follow each other at once. ``running`` is the ingest that
    the files have outrun, if one is active; it stops first, and the same table and
    checkpoint go on without loss or repeat. ``options`` are those of ``start_ingest``.
    """
    if running is not None:
        running.stop()
    with few_listing_tasks(spark):
        await_drained(start_ingest(spark, landing_root, checkpoint, available_now=True, **options))
    return start_ingest(spark, landing_root, checkpoint, **options)


def await_drained(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait until a backfill run stops by itself; fail on error, or on timeout if one is given."""
    finished = True
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_seconds)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish within {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


def committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """Number of micro-batches the stream has committed under ``checkpoint``."""
    return sum(1 for name in storage.list_dir(spark, f"{checkpoint}/commits") if name.isdigit())


def await_committed_batches(
    spark: SparkSession, query: StreamingQuery, checkpoint: str, batches: int, timeout_seconds: float = 600
) -> None:
    """Wait until the stream has committed at least ``batches`` micro-batches."""
    deadline = time.monotonic() + timeout_seconds
    while committed_batches(spark, checkpoint) < batches:
        if not query.isActive and committed_batches(spark, checkpoint) < batches:
            raise RuntimeError(f"stream {query.name} stopped early: {query.exception()}")
        if time.monotonic() > deadline:
            raise TimeoutError(f"stream {query.name} committed fewer than {batches} batches")
        time.sleep(0.2)


def stop_streams(spark: SparkSession, name: str | None = None) -> list[str]:
    """Stop the active streams, or only the one with ``name``; returns their names."""
    stopped = []
    for query in spark.streams.active:
        if name is None or query.name == name:
            query.stop()
            stopped.append(query.name)
            log.info("stopped stream %s", query.name)
    return stopped


class MicroBatchRows(StreamingQueryListener):
    """Rows read by each micro-batch of one named stream, from its progress.

    Attach before starting the stream. The driver keeps one number per
    batch. Progress reports of triggers that found no data carry the id of
    a batch not yet run and are overwritten when that batch runs.
    """

    def __init__(self, query_name: str):
        super().__init__()
        self.query_name = query_name
        self.rows: dict[int, int] = {}
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self.query_name:
            with self._lock:
                self.rows[int(progress.batchId)] = int(progress.numInputRows)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def snapshot(self) -> dict[int, int]:
        with self._lock:
            return dict(self.rows)

    def wait_for(self, batches: int, timeout_seconds: float = 60) -> dict[int, int]:
        """Wait until batches 0 .. batches-1 have reported; listener events are asynchronous."""
        deadline = time.monotonic() + timeout_seconds
        while not all(b in self.snapshot() for b in range(batches)):
            if time.monotonic() > deadline:
                raise TimeoutError(f"progress of {self.query_name} missing for some of {batches} batches")
            time.sleep(0.1)
        return self.snapshot()


def admitted_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per file the stream's file source admitted, with its batch id.

    The file source records each admitted file, with the id of the batch
    that took it, in its log under the checkpoint (JSON lines; compacted
    logs repeat earlier entries, hence the distinct). Header-only files are
    admitted like any other.
    """
    return (
        spark.read.schema("path string, timestamp long, batchId long")
        .json(f"{checkpoint}/sources/0")
        .where(F.col("path").isNotNull() & F.col("batchId").isNotNull())
        .select(F.col("path"), F.col("batchId").alias("batch_id"))
        .distinct()
    )


def micro_batch_admissions(spark: SparkSession, checkpoint: str, rows_by_batch: dict[int, int]) -> DataFrame:
    """What each micro-batch admitted: its files and the rows it appended.

    Files come from the source's log in the checkpoint; rows from the
    stream's own progress (``MicroBatchRows``), so no input is read again.
    Both sides hold one row per batch when joined.
    """
    files = admitted_files(spark, checkpoint).groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"))
    rows = spark.createDataFrame(sorted(rows_by_batch.items()), "batch_id long, rows long")
    return (
        files.join(rows, "batch_id", "left")
        .select("batch_id", "files", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
        .orderBy("batch_id")
    )
