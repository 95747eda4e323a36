"""Structured Streaming ingest of the landing zone."""
from tidemark.streaming.daily_report import read_daily_report, start_daily_report
from tidemark.streaming.ingest import (
    DEFAULT_MAX_FILES_PER_TRIGGER,
    DEFAULT_QUERY_NAME,
    DEFAULT_TABLE,
    DEFAULT_TRIGGER,
    MicroBatchRows,
    admitted_files,
    await_committed_batches,
    await_drained,
    catch_up,
    committed_batches,
    few_listing_tasks,
    micro_batch_admissions,
    start_ingest,
    stop_streams,
    without_resends,
)

__all__ = [
    "DEFAULT_MAX_FILES_PER_TRIGGER",
    "DEFAULT_QUERY_NAME",
    "DEFAULT_TABLE",
    "DEFAULT_TRIGGER",
    "MicroBatchRows",
    "admitted_files",
    "await_committed_batches",
    "await_drained",
    "catch_up",
    "committed_batches",
    "few_listing_tasks",
    "micro_batch_admissions",
    "read_daily_report",
    "start_daily_report",
    "start_ingest",
    "stop_streams",
    "without_resends",
]
