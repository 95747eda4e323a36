"""Row selections over the events table: one asset, the greatest asset, previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import asset_number_value

# Ids are compared in the widest integer type, as some exceed 64 bits.
ID_NUMBER = "decimal(38,0)"

# Repeatable preview order of the events table. Rows equal in these seven
# columns are equal in all nine, so the first n rows form a fixed multiset.
EVENTS_PREVIEW_ORDER = (
    "EventTs",
    "AssetNumber",
    "Value",
    "Description",
    "IngestYear",
    "IngestMonth",
    "IngestDay",
)


def for_asset(events: DataFrame, key: str, asset: str = "AssetNumber") -> DataFrame:
    """Rows whose asset id equals ``key`` character for character.

    The key is bound as a literal, never spliced into SQL text, so quotes in
    it are plain data. The equality reaches the Parquet scan as a pushed
    filter and lets row groups be skipped.
    """
    return events.where(F.col(asset) == F.lit(key))


def for_asset_numeric(events: DataFrame, key: int | Column, asset: str = "AssetNumber") -> DataFrame:
    """Rows whose asset id is an integer numeral of value ``key``.

    '15820', '015820' and ' 15820 ' all match 15820; '#15820', '' and NULL
    never match, and no id raises an error.
    """
    key_col = key if isinstance(key, Column) else F.lit(str(int(key))).cast(ID_NUMBER)
    # Any numeral of value key contains the digits of |key|: a cheap byte
    # search that rejects most rows before the pattern test and the cast.
    digits = F.lit(str(abs(int(key)))) if not isinstance(key, Column) else F.abs(key).cast("string")
    candidate = F.col(asset).contains(digits)
    return events.where(candidate & (asset_number_value(F.col(asset), ID_NUMBER) == key_col))


def max_asset_key(events: DataFrame, asset: str = "AssetNumber") -> Column:
    """Numeric value of the greatest asset id in string order, as a scalar subquery.

    NULL when the greatest id is NULL or not an integer numeral. The
    conversion runs inside the subquery, so the table is aggregated once.
    """
    return events.agg(asset_number_value(F.max(asset), ID_NUMBER)).scalar()


def for_max_asset(events: DataFrame, asset: str = "AssetNumber") -> DataFrame:
    """Rows of the asset whose id is greatest in string order, matched by value.

    The maximum is a scalar subquery over the same relation, so the key and
    the rows come from one state of the table in one plan, and nothing is
    collected to the driver. When the greatest id is NULL or not a numeral
    the result is empty.
    """
    return for_asset_numeric(events, max_asset_key(events, asset), asset)


def sort_columns(names) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in names]


def preview(events: DataFrame, n: int = 20, order_by=EVENTS_PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` rows in a repeatable ascending order, NULLs first.

    A sort followed by a limit plans as a top-k: each task keeps its own best
    n rows and only those are merged, so the table is never fully sorted.
    """
    return events.orderBy(*sort_columns(order_by)).limit(int(n))


def pick_asset(events: DataFrame, asset: str = "AssetNumber") -> DataFrame:
    """The least non-NULL asset id in string order, as one row ``asset``.

    A partial-then-final minimum rather than a sort; no row when no row has
    an asset id. The choice does not depend on how the table is stored.
    """
    return events.agg(F.min(asset).alias("asset")).where(F.col("asset").isNotNull())
