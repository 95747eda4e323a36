"""Stand-ins for assets, against a plain calculation over series made up here."""

import itertools
import math
import random

import numpy as np
import pytest

from tidemark.operators import hourly_readings, standin_assets

HOURLY = "asset long, hour long, mean double"


def _series():
    """Hourly means by asset, with gaps, copies, steps, and series that are constant in part."""
    rng = random.Random(8)
    shared = [[rng.gauss(0, 1) for _ in range(90)] for _ in range(3)]
    series = {}
    for asset in range(40):
        base, noise = shared[asset % 3], rng.uniform(0.1, 2)
        hours = rng.sample(range(90), rng.choice([20, 40, 60, 90]))
        series[asset] = {h: 50 + base[h] + noise * rng.gauss(0, 1) for h in hours}
    series[100] = dict(series[1])
    series[101] = {h: 2 * v for h, v in series[1].items()}
    series[102] = {h: -v for h, v in series[1].items()}
    series[103] = {h: 0.1 for h in range(90)}
    series[104] = {h: 0.1 if h < 60 else 1e6 + h for h in range(90)}
    series[105] = {h: 1e9 + h % 7 if h < 60 else -1e14 for h in range(90)}
    series[106] = {h: h * h * 1e-200 for h in range(60)}
    series[107] = {h: 0.0 for h in range(30)} | {h: h * 1e200 for h in range(30, 90)}
    series[108] = {h: float(h % 5) for h in range(23)}
    return series


def _expected(series, least, most):
    found = {}
    for a, b in itertools.permutations(series, 2):
        common = sorted(series[a].keys() & series[b].keys())
        if len(common) < least:
            continue
        x, y = (np.array([series[s][h] for h in common]) for s in (a, b))
        if x.min() == x.max() or y.min() == y.max():
            continue
        x, y = x / abs(x).max(), y / abs(y).max()
        x, y = x - x.mean(), y - y.mean()
        r = math.fsum(x * y) / math.sqrt(math.fsum(x * x) * math.fsum(y * y))
        found.setdefault(a, []).append((-round(r, 9), b, len(common)))
    return {a: sorted(pairs)[:most] for a, pairs in found.items()}


@pytest.mark.parametrize("cells", [1_000_000, 900])
def test_standins_equal_a_comparison_of_all_pairs(spark, cells):
    series = _series()
    rows = [(a, 3600 * h, v) for a, hours in series.items() for h, v in hours.items()]
    found = {}
    result = standin_assets(spark.createDataFrame(rows, HOURLY).repartition(4), block_cells=cells)
    for r in result.orderBy("asset", "place").collect():
        found.setdefault(r["asset"], []).append((-round(r["correlation"], 9), r["standin"], r["hours"]))
        assert r["place"] == len(found[r["asset"]])
    assert found == _expected(series, 24, 5)
    assert 103 not in found and 108 not in found


def test_few_assets_and_empty_tables(spark):
    assert standin_assets(spark.createDataFrame([], HOURLY)).count() == 0
    alone = [(1, 3600 * h, float(h)) for h in range(50)]
    assert standin_assets(spark.createDataFrame(alone, HOURLY)).count() == 0


def test_hourly_means_take_each_reading_once(spark):
    rows = [("7", 10, 1.0, None), ("07", 10, 1.0, None), ("7", 20, 4.0, None), ("7", 30, -999.0, None), ("7", 3600, 9.0, "x"), ("x", 1, 1.0, None)]
    events = spark.createDataFrame(rows, "AssetNumber string, EventTs long, Value double, Description string")
    assert {(r["asset"], r["hour"], r["readings"], r["mean"]) for r in hourly_readings(events).collect()} == {
        (7, 0, 2, 2.5), (7, 3600, 1, 9.0),
    }
