"""Build tables that analysts can rely on, beside the tables they leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.bands import daily_summaries, monthly_value_bands
from tidemark.operators.levels import hourly_readings
from tidemark.operators.sales import contested_sales, standing_sales
from tidemark.operators.standins import standin_assets
from tidemark.operators.trusted import trusted_readings, unusable_readings
from tidemark.storage import PARQUET_CODEC


def _store(rows: DataFrame, location: str) -> None:
    rows.write.mode("errorifexists").option("compression", PARQUET_CODEC).parquet(location)


def curate_readings(events: DataFrame, quarantine: str) -> DataFrame:
    """The trusted readings; unusable rows are written to ``quarantine``."""
    _store(unusable_readings(events), quarantine)
    return trusted_readings(events)


def curate_sales(records: DataFrame, conflicts: str) -> DataFrame:
    """The sales that stand; lines that settle nothing are written to ``conflicts``."""
    _store(contested_sales(records), conflicts)
    return standing_sales(records)


def summarised_value_bands(events: DataFrame, summaries: str) -> DataFrame:
    """Monthly bands from the daily summaries, which are written to ``summaries`` first."""
    _store(daily_summaries(events), summaries)
    return monthly_value_bands(events.sparkSession.read.parquet(summaries))


def stored_standins(events: DataFrame, hourly: str) -> DataFrame:
    """Stand-ins for each asset from its hourly means, which are written to ``hourly`` first."""
    _store(hourly_readings(events).select("asset", "hour", "mean"), hourly)
    return standin_assets(events.sparkSession.read.parquet(hourly))
