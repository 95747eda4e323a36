"""Property-sale records: a headerless CSV file with a declared typed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import integer_from_text
from tidemark.schemas import PRICE_PAID_COLUMNS, PRICE_PAID_RECORD_SCHEMA, PRICE_PAID_TEXT_SCHEMA

# Sale dates are written as wall-clock minutes, read as UTC.
PRICE_PAID_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm"


def read_price_paid(spark: SparkSession, path: str, with_status: bool = False) -> DataFrame:
    """Read property sales, binding the first 14 fields by position.

    ``with_status`` adds the line's 16th field as ``record_status``: whether
    the line adds (A), changes (C) or deletes (D) the sale.

    Surplus fields on a line are ignored and short lines are padded with
    NULL. A field that does not parse, such as a price of 'oops' or above the
    int range, or a date of 'unknown', becomes NULL and the row stays. The
    price is bound as text and converted only when it is a run of ASCII
    digits with an optional sign. Dates must match ``yyyy-MM-dd HH:mm`` and
    are read in UTC whatever the session time zone. Quoted text keeps its
    case, edge spaces and commas.
    """
    status = ["record_status"] if with_status else []
    raw = (
        spark.read.schema(PRICE_PAID_RECORD_SCHEMA if with_status else PRICE_PAID_TEXT_SCHEMA)
        .option("header", "false")
        .option("enforceSchema", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", PRICE_PAID_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    price = integer_from_text("price_paid", "int").alias("price_paid")
    return raw.select(*[price if c == "price_paid" else F.col(c) for c in PRICE_PAID_COLUMNS + status])
