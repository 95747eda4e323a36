"""Column functions over asset ids and login names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer numeral with optional sign and edge white space, such as
# ' 015820 ' or '+15820'.
_NUMERAL = r"^\s*[+-]?[0-9]+\s*$"

# Every maximal run of characters other than ASCII letters and digits.
_NON_WORD_RUN = "[^A-Za-z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asset_number_value(asset: Column | str, type_name: str = "long") -> Column:
    """Numeric value of an asset id written as an integer numeral.

    Leading and trailing white space and leading zeros are ignored, so
    '15820', '015820' and ' 15820 ' all give 15820. Ids that are not
    numerals ('#15820', '', NULL) or overflow the type give NULL and never an
    error, unlike a plain cast under ANSI mode.
    """
    c = _col(asset)
    # One pattern test guards the cast, which trims the edge white space
    # itself and is NULL on overflow; no text is extracted per row.
    return F.when(c.rlike(_NUMERAL), c.try_cast(type_name))


def safe_identifier(name: Column | str) -> Column:
    """A login turned into a namespace name the catalog accepts.

    Each maximal run of characters other than A-Z, a-z and 0-9 (underscores,
    dots, '@', spaces, non-ASCII letters) becomes one underscore. Case is kept
    and nothing is trimmed: 'a.b--c@x.org' gives 'a_b_c_x_org'.
    """
    return F.regexp_replace(_col(name), _NON_WORD_RUN, "_")
