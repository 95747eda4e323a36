"""Declared schemas of every input and table the jobs handle.

Schemas are fixed and passed to every reader: nothing is inferred, so a
malformed field becomes NULL instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A landed reading file: four CSV fields bound by position (the file header is
# skipped whatever its names), then the year=/month=/day= directory values. Time
# and value are taken as text and converted by strict rules (see
# tidemark.functions.text).
LANDING_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("AssetNumber", T.StringType(), True),
        T.StructField("Ts", T.StringType(), True),
        T.StructField("Value", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
    ]
)

# The cleaned events table, in column order.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("AssetNumber", T.StringType(), True),
        T.StructField("EventTs", T.LongType(), True),
        T.StructField("EventDate", T.TimestampType(), True),
        T.StructField("DateKey", T.IntegerType(), True),
        T.StructField("Value", T.DoubleType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("IngestYear", T.IntegerType(), True),
        T.StructField("IngestMonth", T.IntegerType(), True),
        T.StructField("IngestDay", T.IntegerType(), True),
    ]
)

EVENTS_COLUMNS = [f.name for f in EVENTS_SCHEMA.fields]

# Property sales: a headerless CSV file whose first 14 fields bind by
# position; any surplus fields on a line are ignored.
PRICE_PAID_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("price_paid", T.IntegerType(), True),
        T.StructField("transaction_date", T.TimestampType(), True),
        T.StructField("postcode", T.StringType(), True),
        T.StructField("property_type", T.StringType(), True),
        T.StructField("new_build", T.StringType(), True),
        T.StructField("estate_type", T.StringType(), True),
        T.StructField("paon", T.StringType(), True),
        T.StructField("saon", T.StringType(), True),
        T.StructField("street", T.StringType(), True),
        T.StructField("locality", T.StringType(), True),
        T.StructField("town_city", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
    ]
)

PRICE_PAID_COLUMNS = [f.name for f in PRICE_PAID_SCHEMA.fields]

# Property sales as bound by position before the price is converted.
PRICE_PAID_TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType(), True) if f.name == "price_paid" else f for f in PRICE_PAID_SCHEMA.fields]
)

# The same with the two fields that follow: the kind of sale, and whether the
# line adds (A), changes (C) or deletes (D) it.
PRICE_PAID_RECORD_SCHEMA = T.StructType(
    [
        *PRICE_PAID_TEXT_SCHEMA.fields,
        T.StructField("ppd_category", T.StringType(), True),
        T.StructField("record_status", T.StringType(), True),
    ]
)

# Header line written at the top of every landed reading file.
LANDING_HEADER = ["asset", "ts", "value", "comments"]


def events_ddl() -> str:
    """Column list of the events table as SQL DDL, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in EVENTS_SCHEMA.fields)
