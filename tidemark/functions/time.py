"""Time columns computed in UTC by integer arithmetic.

Spark's ``date_format``, ``to_date`` and ``date_trunc`` follow the session
time zone. Readings are stamped in epoch seconds and every report groups by
UTC day or hour, so these helpers work on epoch numbers instead and give the
same answer under any session zone. All are built-in expressions and stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range
# of Spark's timestamp type. Outside it a reading has no event time.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp; NULL for NULL or out-of-range input."""
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.timestamp_seconds(s))


def epoch_to_utc_date(seconds: Column | str) -> Column:
    """Epoch seconds to their UTC calendar date; NULL when out of range."""
    s = _col(seconds)
    day_number = F.floor(s / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(s.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.date_from_unix_date(day_number))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return epoch_to_utc_date(F.unix_seconds(_col(ts)))


def date_key(date: Column) -> Column:
    """A date as the integer yyyyMMdd, such as 20191001."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def epoch_to_date_key(seconds: Column | str) -> Column:
    """Epoch seconds to the integer yyyyMMdd of their UTC date."""
    return date_key(epoch_to_utc_date(seconds))


def utc_hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def zero_padded_date_parts(date: Column) -> tuple[Column, Column, Column]:
    """Year, month and day of a date as the text of landing directories.

    The year is four digits, month and day two (``month=03``, ``day=07``).
    """
    return (
        F.lpad(F.year(date).cast("string"), 4, "0"),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    )
