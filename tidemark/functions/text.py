"""Strict conversion of CSV field text to numbers.

Spark's typed CSV parse goes through Java's number parsers, which also take
'NaN', 'Infinity', hexadecimal floats, a trailing 'd' or 'f', padding and
non-ASCII digits. The readers bind those fields as text instead and convert
them here: a field becomes a number only when it is written as one, and any
other text becomes NULL without failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _edges_visible(c: Column) -> Column:
    # The cast trims edge characters at or below a space; the rules do not.
    return (F.substring(c, 1, 1) > F.lit(" ")) & (F.substring(c, -1, 1) > F.lit(" "))


def integer_from_text(text: Column | str, type_name: str = "long") -> Column:
    """The integer a field spells, or NULL when it is not one or overflows.

    Spark's cast of text to an integer takes an optional sign and ASCII
    digits, and also trims edge characters at or below a space; the guard
    rejects those edges, so '+12' and '0123' parse while ' 12', '1.0',
    '１２' and '12L' give NULL. Only cheap edge tests run per row.
    """
    c = _col(text)
    return F.when(_edges_visible(c), c.try_cast(type_name))


def double_from_text(text: Column | str) -> Column:
    """The double a field spells as a decimal number, or NULL otherwise.

    Spark's cast of text to a double follows Java's parser, which besides
    decimal numbers ('0.25', '-999', '.5', '8.5e-7') takes padded text,
    'NaN' and 'Infinity', a 'd' or 'f' suffix and hexadecimal forms. The
    guard rejects exactly those extras: visible edges, a last character that
    is a digit or a point, and no 'x'. Only cheap edge tests and one byte
    search run per row.
    """
    c = _col(text)
    last = F.substring(c, -1, 1)
    ends_like_a_number = ((last >= F.lit("0")) & (last <= F.lit("9"))) | (last == F.lit("."))
    no_hex = ~c.contains("x") & ~c.contains("X")
    value = F.when(_edges_visible(c) & ends_like_a_number & no_hex, c.try_cast("double"))
    # A number too large for a double has no value that could be written back.
    return F.when(F.abs(value) < F.lit(float("inf")), value)
