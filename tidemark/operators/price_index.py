"""House prices from year to year, by sales of the same address."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date

ADDRESS = ["paon", "saon", "street", "town_city"]


def _linked_years(weights: np.ndarray) -> list[list[int]]:
    """Positions of the years, in groups that shared addresses link."""
    groups, left = [], set(range(len(weights)))
    while left:
        group, new = set(), {min(left)}
        while new:
            group |= new
            new = {int(y) for y in np.flatnonzero(weights[list(new)].any(axis=0))} - group
        groups.append(sorted(group))
        left -= group
    return groups


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Per UTC year its sales and its price level, 100 in ``base_year``.

    Least squares give each address and each year a number so that they add up to
    the logarithms of the prices. Only differences between sales of one address
    move the index, so the mix of houses sold doesn't matter. Years are compared
    where addresses sold in both, or in a chain of such years; ``base_year`` is the
    earliest year linked in that way. Sales without a price above 0, a date or a
    ``paon``, ``street`` or ``town_city`` are left out; a NULL ``saon`` equals
    another.

    Spark removes the addresses from the equations, one row per address and year
    at a time. What is left, at most one number per pair of years, is solved here
    at once, when the function is called.
    """
    price_year = F.year(utc_date("transaction_date"))
    per_year = (
        sales.where(F.col("price_paid") > 0)
        .dropna(subset=["transaction_date", "paon", "street", "town_city"])
        .groupBy(*ADDRESS, price_year.alias("year"))
        .agg(F.count(F.lit(1)).alias("sales"), F.avg(F.log("price_paid")).alias("level"))
    )
    # The sales of an address are gathered as one entry per year.
    addresses = per_year.groupBy(*ADDRESS).agg(
        F.collect_list(F.struct("year", "sales", "level")).alias("years"), F.sum("sales").alias("all")
    )
    pairs = addresses.select("years", "all", F.explode("years").alias("one")).select(
        "one", "all", F.explode("years").alias("other")
    )
    shared = F.col("one.sales") * F.col("other.sales") / F.col("all")
    equations = (
        pairs.groupBy(F.col("one.year").alias("year"), F.col("other.year").alias("other"))
        .agg(
            F.sum("one.sales").alias("sales"),
            F.sum(shared).alias("weight"),
            F.sum(shared * (F.col("one.level") - F.col("other.level"))).alias("rise"),
        )
        .collect()
    )
    years = sorted({row["year"] for row in equations})
    place = {year: i for i, year in enumerate(years)}
    weights, rises = np.zeros((2, len(years), len(years)))
    counts = {row["year"]: row["sales"] for row in equations if row["year"] == row["other"]}
    for row in equations:
        if row["year"] != row["other"]:
            at = place[row["year"]], place[row["other"]]
            weights[at], rises[at] = row["weight"], row["rise"]
    balance = np.diag(weights.sum(axis=1)) - weights
    rows = []
    for base, *later in _linked_years(weights):
        numbers = np.linalg.solve(balance[np.ix_(later, later)], rises[later].sum(axis=1))
        for i, number in zip([base, *later], [0.0, *numbers]):
            rows.append((years[i], years[base], counts[years[i]], float(100 * np.exp(number))))
    return sales.sparkSession.createDataFrame(rows, "year int, base_year int, sales long, price_index double")
