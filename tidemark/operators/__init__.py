"""DataFrame-to-DataFrame operators over readings and events."""

from tidemark.operators.aggregate import (
    daily_average,
    hourly_average,
    hourly_average_all_assets,
    max_asset,
    max_asset_hourly_average,
    row_count,
)
from tidemark.operators.bands import daily_summaries, monthly_value_bands
from tidemark.operators.clean import clean_events
from tidemark.operators.levels import hourly_readings, level_shifts
from tidemark.operators.notes import readings_with_notes
from tidemark.operators.price_index import repeat_sales_index
from tidemark.operators.quality import (
    asset_daily_extremes,
    directory_date_mismatch,
    landing_partitions,
    late_reading_lag,
    null_field_report,
    repeated_readings,
)
from tidemark.operators.sales import contested_sales, standing_sales, suspect_sales, town_year_prices
from tidemark.operators.select import (
    EVENTS_PREVIEW_ORDER,
    for_asset,
    for_asset_numeric,
    for_max_asset,
    pick_asset,
    preview,
)
from tidemark.operators.silences import asset_silences
from tidemark.operators.standins import standin_assets
from tidemark.operators.trusted import trusted_readings, unusable_readings

__all__ = [
    "EVENTS_PREVIEW_ORDER",
    "asset_daily_extremes",
    "asset_silences",
    "clean_events",
    "contested_sales",
    "daily_average",
    "daily_summaries",
    "directory_date_mismatch",
    "for_asset",
    "for_asset_numeric",
    "for_max_asset",
    "hourly_average",
    "hourly_average_all_assets",
    "landing_partitions",
    "late_reading_lag",
    "level_shifts",
    "max_asset",
    "max_asset_hourly_average",
    "monthly_value_bands",
    "null_field_report",
    "pick_asset",
    "preview",
    "readings_with_notes",
    "repeat_sales_index",
    "repeated_readings",
    "row_count",
    "standin_assets",
    "standing_sales",
    "suspect_sales",
    "town_year_prices",
    "trusted_readings",
    "unusable_readings",
]
