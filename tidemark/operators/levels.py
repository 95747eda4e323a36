"""Times at which an asset's readings moved to another level and stayed there."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import SECONDS_PER_HOUR
from tidemark.operators.trusted import trusted_readings

#: The value that sensors send for a missing reading.
MISSING_READING = -999.0


def _run_starts(count: np.ndarray, mean: np.ndarray, penalty: float) -> list[int]:
    """Positions at which the runs of the least total begin.

    The total is the squared distance of all readings from their run's mean plus
    ``penalty`` per run; of equal totals the one with the fewest runs wins. Each
    hour keeps only those earlier starts that can still lead to the least total.
    """
    hours = len(count)
    centred = mean - np.average(mean, weights=count)
    n, s, q = (np.concatenate([[0.0], np.cumsum(count * centred**power)]) for power in (0, 1, 2))
    rounding = 1e-12 * q[-1]
    least, runs, start = np.zeros(hours + 1), np.zeros(hours + 1, int), np.zeros(hours + 1, int)
    open_starts = np.array([0])
    for end in range(1, hours + 1):
        spread = q[end] - q[open_starts] - (s[end] - s[open_starts]) ** 2 / (n[end] - n[open_starts])
        total = least[open_starts] + spread
        equal = open_starts[total <= total.min() + rounding]
        start[end] = equal[np.argmin(runs[equal])]
        least[end], runs[end] = total.min() + penalty, runs[start[end]] + 1
        open_starts = np.append(open_starts[total <= least[end] + rounding], end)
    found = [int(start[hours])]
    while found[-1]:
        found.append(int(start[found[-1]]))
    return found[::-1]


def _asset_runs(hours: pd.DataFrame) -> pd.DataFrame:
    hours = hours.sort_values("hour", ignore_index=True)
    count, mean = hours["readings"].to_numpy(float), hours["mean"].to_numpy()
    repeated = count.sum() - len(hours)
    noise = hours["spread"].sum() / repeated if repeated else math.inf
    if noise == 0:  # runs cost nothing, so each change of the mean begins one
        starts = [0, *(np.flatnonzero(np.diff(mean)) + 1)]
    elif len(hours) > 1 and math.isfinite(noise):
        starts = _run_starts(count, mean, 3 * math.log(len(hours)) * noise)
    else:
        starts = [0]
    readings = np.add.reduceat(count, starts)
    return pd.DataFrame(
        {
            "asset": hours["asset"].iloc[0],
            "first": hours["hour"].to_numpy()[starts],
            "last": hours["hour"].to_numpy()[[*(np.array(starts[1:], int) - 1), len(hours) - 1]],
            "readings": readings.astype("int64"),
            "level": np.add.reduceat(count * mean, starts) / readings,
        }
    )


def hourly_readings(events: DataFrame) -> DataFrame:
    """Per asset and hour the number of distinct readings, their mean and their squared distance from it.

    ``hour`` is the epoch second at which the hour begins. ``MISSING_READING`` and
    readings outside the range of timestamps are left out.
    """
    second = F.unix_seconds("EventDate")
    # The sum of equal values divided by their number can differ from the value.
    mean = F.when(F.min("Value") == F.max("Value"), F.min("Value")).otherwise(F.avg("Value"))
    return (
        trusted_readings(events)
        .where((F.col("Value") != MISSING_READING) & F.col("EventDate").isNotNull())
        .groupBy("asset", (second - F.pmod(second, F.lit(SECONDS_PER_HOUR))).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            mean.alias("mean"),
            (F.var_pop("Value") * F.count(F.lit(1))).alias("spread"),
        )
    )


def level_shifts(events: DataFrame) -> DataFrame:
    """The runs of hours over which each asset's readings kept to one level.

    Every distinct reading counts once, except ``MISSING_READING``; readings
    outside the range of timestamps have no hour and are left out. The runs are
    those with the least squared distance of the readings from their run's mean,
    plus a penalty per run of 3 ln(hours) times the variance within an hour. An
    asset without two readings in any hour is one run, as is a steady one.

    Readings shrink to one row per asset and hour before an asset's hours meet in
    one task, so that a task grows with the time covered, not with the readings.
    """
    runs = hourly_readings(events).groupBy("asset").applyInPandas(
        _asset_runs, "asset long, first long, last long, readings long, level double"
    )
    return runs.select(
        "asset",
        F.timestamp_seconds("first").alias("run_from"),
        F.timestamp_seconds(F.col("last") + SECONDS_PER_HOUR).alias("run_until"),
        "readings",
        "level",
    )
