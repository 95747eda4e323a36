"""Explore the asset with the greatest id, as an analyst does before plotting."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from tidemark.functions.ids import asset_number_value
from tidemark.operators.aggregate import hourly_average, max_asset
from tidemark.operators.select import ID_NUMBER, for_asset_numeric, preview

if TYPE_CHECKING:
    import pandas as pd


def explore_greatest_asset(events: DataFrame, n: int = 20, show: bool = True) -> tuple[str | None, pd.DataFrame]:
    """Find the greatest asset id, show its first rows, return its hourly series.

    Only the id (one value), the preview (``n`` rows) and the hourly series
    (at most one row per hour per spelling of the id) reach the driver; the
    table is read once for each. The series comes back as a pandas frame in
    hour order, ready to plot; it is empty when the id is no numeral.
    """
    found = max_asset(events).select("max_asset", asset_number_value("max_asset", ID_NUMBER).alias("number")).first()
    known = events if found["number"] is not None else events.limit(0)
    number = int(found["number"] or 0)
    if show:
        preview(for_asset_numeric(known, number), n).show(n, truncate=False)
    return found["max_asset"], hourly_average(known, number).toPandas()
