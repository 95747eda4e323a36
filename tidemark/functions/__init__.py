"""Built-in column expressions used across the jobs."""

from tidemark.functions.ids import asset_number_value, safe_identifier
from tidemark.functions.text import double_from_text, integer_from_text
from tidemark.functions.time import (
    date_key,
    epoch_to_date_key,
    epoch_to_timestamp,
    epoch_to_utc_date,
    utc_date,
    utc_hour_start,
    zero_padded_date_parts,
)

__all__ = [
    "asset_number_value",
    "date_key",
    "double_from_text",
    "epoch_to_date_key",
    "epoch_to_timestamp",
    "epoch_to_utc_date",
    "integer_from_text",
    "safe_identifier",
    "utc_date",
    "utc_hour_start",
    "zero_padded_date_parts",
]
