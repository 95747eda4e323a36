"""For each asset, the others whose readings move most like its own."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Assets are dealt into blocks whose table of hours has about this many cells (8 MB).
BLOCK_CELLS = 1_000_000

#: Assets of one block that are compared with the other block at a time.
TILE = 500

#: Correlations that agree to this many places are equal; sums differ beyond that.
PLACES = 12

#: A pair is summed anew where less than this share of a series' squares is left as variance.
LEAST_VARIANCE = 0.01


def _series(means: pd.DataFrame, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The assets in ascending order, and a row of means for each; NaN where an hour has none."""
    assets, row = np.unique(means["asset"], return_inverse=True)
    table = np.full((len(assets), len(hours)), np.nan)
    table[row, np.searchsorted(hours, means["hour"])] = means["mean"]
    # Scaling by a power of two changes no digit, and keeps squares in range.
    largest = np.nanmax(np.abs(table), axis=1, keepdims=True)
    return assets, np.ldexp(table, -np.frexp(largest)[1])


def _correlate_one(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlation of one series with each of the others over their common hours; NaN where one is constant."""
    common = ~np.isnan(others) & ~np.isnan(series)
    count = common.sum(axis=1, keepdims=True)
    distances, changes = [], True
    for values in (np.broadcast_to(series, others.shape), others):
        low, high = np.where(common, values, np.inf).min(axis=1), np.where(common, values, -np.inf).max(axis=1)
        changes &= low < high
        mean = np.where(common, values, 0).sum(axis=1, keepdims=True) / count
        distances.append(np.where(common, values - mean, 0))
    x, y = distances
    result = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(changes, result, np.nan)


def _correlate(left: np.ndarray, right: np.ndarray, least_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of common hours and correlation of all rows of ``left`` with all of ``right``.

    The correlation is NaN for pairs that don't count.
    """
    a, b = (np.nan_to_num(t - np.nanmean(t, axis=1, keepdims=True)) for t in (left, right))
    in_a, in_b = ((~np.isnan(t)).astype(float) for t in (left, right))
    count = in_a @ in_b.T
    sum_a, sum_b = a @ in_b.T, in_a @ b.T
    squares_a, squares_b = (a * a) @ in_b.T, in_a @ (b * b).T
    rest_a, rest_b = squares_a - sum_a**2 / count, squares_b - sum_b**2 / count
    result = (a @ b.T - sum_a * sum_b / count) / np.sqrt(rest_a * rest_b)
    enough = count >= least_hours
    # Where the variance is a small difference of large sums, or none, take the distances themselves.
    unsure = enough & ~((rest_a > LEAST_VARIANCE * squares_a) & (rest_b > LEAST_VARIANCE * squares_b))
    for row in np.flatnonzero(unsure.any(axis=1)):
        result[row, unsure[row]] = _correlate_one(left[row], right[unsure[row]])
    result[~enough] = np.nan
    return count, np.clip(np.round(result, PLACES), -1, 1)


def _best(assets: np.ndarray, others: np.ndarray, hours: np.ndarray, correlation: np.ndarray, most: int) -> pd.DataFrame:
    """For each row's asset the ``most`` columns of the greatest correlation; ``others`` ascend."""
    order = np.argsort(-correlation, axis=1, kind="stable")[:, :most]  # NaN comes last
    rows = np.arange(len(assets))[:, None]
    found = pd.DataFrame(
        {
            "asset": np.repeat(assets, order.shape[1]),
            "standin": others[order].ravel(),
            "hours": hours[rows, order].ravel().astype("int64"),
            "correlation": correlation[rows, order].ravel(),
        }
    )
    return found.dropna()


def _compare_blocks(least_hours: int, most: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def tiles(first: int, second: int, means: pd.DataFrame) -> Iterator[pd.DataFrame]:
        hours = np.unique(means["hour"])
        assets, table = _series(means[means["block"] == first], hours)
        others, other_table = (assets, table) if first == second else _series(means[means["block"] == second], hours)
        for start in range(0, len(assets), TILE):
            some = assets[start : start + TILE]
            with np.errstate(divide="ignore", invalid="ignore"):
                count, correlation = _correlate(table[start : start + TILE], other_table, least_hours)
            if first == second:  # each pair once
                correlation[others <= some[:, None]] = np.nan
            yield _best(some, others, count, correlation, most)
            yield _best(others, some, count.T, correlation.T, most)

    def compare(key: tuple, means: pd.DataFrame) -> pd.DataFrame:
        first, second = key
        if not {first, second} <= set(means["block"]):  # one of the blocks is empty
            return pd.DataFrame({"asset": [], "standin": [], "hours": [], "correlation": []})
        return pd.concat(tiles(first, second, means))

    return compare


def standin_assets(
    hourly: DataFrame, least_hours: int = 24, most: int = 5, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """The ``most`` other assets whose hourly means correlate best with each asset's.

    ``hourly`` holds a stored ``mean`` for each ``asset`` and ``hour``. Two assets
    are compared over the hours that both have, which must be ``least_hours`` or
    more. A pair doesn't count if either series is constant there. ``place`` 1 is
    the greatest correlation (Pearson's); of equal ones the smaller asset comes
    first. An asset without a pair has no row.

    The result is exact. Every block of assets meets every other one in a task of
    its own, as products of matrices, and hands on only the best few of each
    asset. So the work grows with the square of the number of assets, but the
    memory of a task and the rows it returns don't, and readings play no part.
    """
    size = hourly.agg(F.count_distinct("asset").alias("assets"), F.count_distinct("hour").alias("hours")).first()
    blocks = max(1, -(-size["assets"] * size["hours"] // block_cells))
    own, other = F.pmod(F.xxhash64("asset"), F.lit(blocks)).cast("int"), F.col("other")
    met = (
        hourly.select("asset", "hour", "mean", own.alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumns({"first": F.least("block", other), "second": F.greatest("block", other)})
    )
    found = met.groupBy("first", "second").applyInPandas(
        _compare_blocks(least_hours, most), "asset long, standin long, hours long, correlation double"
    )
    place = F.row_number().over(Window.partitionBy("asset").orderBy(F.desc("correlation"), "standin"))
    return (
        found.withColumn("place", place)
        .where(F.col("place") <= most)
        .select("asset", "standin", "place", "hours", "correlation")
    )
