"""Reports over typed property-sale records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.schemas import PRICE_PAID_COLUMNS

# Rank accuracy of the median sketch: the value returned lies within about
# 1/MEDIAN_ACCURACY of the group's size from the true middle rank.
MEDIAN_ACCURACY = 10_000


_STATUSES = ["A", "C", "D"]


def _latest_details(records: DataFrame) -> DataFrame:
    """Per id the status that counts, and the least and greatest details under it.

    A deletion counts over changes, and a change over the first entry. All
    lines of a sale agree where the two details are equal. The aggregates
    combine map-side, so repeated lines of one id cost no more than one.
    """
    details = F.struct(*[c for c in PRICE_PAID_COLUMNS if c != "id"])

    def under(status: str) -> Column:
        return F.when(F.col("record_status") == status, details)

    return (
        records.where(F.col("id").isNotNull() & F.col("record_status").isin(_STATUSES))
        .groupBy("id")
        .agg(
            F.max("record_status").alias("record_status"),
            *[pick(under(s)).alias(f"{name}_{s}") for s in "AC" for name, pick in (("low", F.min), ("high", F.max))],
        )
        .where("record_status <> 'D'")
        .select(
            "id",
            "record_status",
            F.coalesce("low_C", "low_A").alias("low"),
            F.coalesce("high_C", "high_A").alias("high"),
        )
    )


def standing_sales(records: DataFrame) -> DataFrame:
    """Every sale that still stands, once, with its current details.

    ``records`` are property-sale lines with their ``record_status``: A adds a
    sale, C changes it and D deletes it. Lines have no order, so a sale whose
    current lines differ is left out; see ``contested_sales``.
    """
    return _latest_details(records).where(F.col("low").eqNullSafe(F.col("high"))).select("id", "low.*")


def contested_sales(records: DataFrame) -> DataFrame:
    """The lines that settle nothing: current lines of a sale that differ from
    each other, and lines without an id or with another status."""
    differing = _latest_details(records).where(~F.col("low").eqNullSafe(F.col("high")))
    known = F.col("id").isNotNull() & F.coalesce(F.col("record_status").isin(_STATUSES), F.lit(False))
    return records.join(differing, ["id", "record_status"], "left_semi").select(records.columns).union(
        records.where(~known)
    )


def town_year_prices(sales: DataFrame) -> DataFrame:
    """Per town and UTC year of sale: sales, mean and approximate median price.

    Rows without a town, date or price are left out. Count and mean are
    exact and combine map-side; the median comes from a bounded quantile
    sketch merged across tasks, so a town holding a large share of all
    sales costs no more memory than a small one.
    """
    priced = sales.where(
        F.col("town_city").isNotNull() & F.col("transaction_date").isNotNull() & F.col("price_paid").isNotNull()
    )
    year = F.year(utc_date("transaction_date"))
    return priced.groupBy(F.col("town_city"), year.alias("year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("price_paid").alias("mean_price"),
        F.percentile_approx("price_paid", 0.5, MEDIAN_ACCURACY).alias("median_price"),
    )


def suspect_sales(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Sales whose price is at least ``factor`` times that of similar sales, or at most that part of it.

    Similar are all sales of the same town, property type and UTC year, with NULL
    equal to NULL; ``typical_price`` is their exact median and ``peers`` their
    number. Sales without a price or date are left out. The median's state holds
    one count per different price, so a large town needs little more than a small one.
    """
    year = F.year(utc_date("transaction_date"))
    priced = sales.where(F.col("price_paid").isNotNull() & F.col("transaction_date").isNotNull())
    priced = priced.select("id", "price_paid", "town_city", "property_type", year.alias("year"))
    group = ["town_city", "property_type", "year"]
    typical = priced.groupBy(*group).agg(F.median("price_paid").alias("typical_price"), F.count(F.lit(1)).alias("peers"))
    typical = typical.withColumnsRenamed({c: f"of_{c}" for c in group})
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group]
    far = (F.col("price_paid") >= F.col("typical_price") * factor) | (F.col("price_paid") * F.lit(float(factor)) <= F.col("typical_price"))
    return priced.join(typical, same).where(far).select("id", "price_paid", "typical_price", "peers")
