"""Readers and writers of the landing zone and of property-sale files."""

from tidemark.sources.landing import (
    STREAM_OPTION_NAMES,
    landing_file_list,
    read_landing,
    read_landing_stream,
    write_landing,
)
from tidemark.sources.price_paid import read_price_paid
from tidemark.sources.synthetic import generate_readings

__all__ = [
    "STREAM_OPTION_NAMES",
    "generate_readings",
    "landing_file_list",
    "read_landing",
    "read_landing_stream",
    "read_price_paid",
    "write_landing",
]
