"""Value bands, level shifts and the price index, against plain calculations over rows made up here."""

import itertools
import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tidemark.operators import daily_summaries, level_shifts, monthly_value_bands, repeat_sales_index

EVENTS = "AssetNumber string, EventTs long, EventDate timestamp, Value double, Description string"
START = datetime(2020, 1, 30, tzinfo=timezone.utc)


def _events(spark, rows):
    """Events of (asset, seconds after START, value, note)."""
    first = int(START.timestamp())
    return spark.createDataFrame(
        [(a, None if t is None else first + t, None if t is None else START + timedelta(seconds=t), v, d) for a, t, v, d in rows],
        EVENTS,
    )


def _assert_band(values, row):
    assert row["readings"] == len(values)
    for p, value in ((0.05, row["p05"]), (0.5, row["p50"]), (0.95, row["p95"])):
        assert value in values
        assert sum(v < value for v in values) <= (p + 0.01) * len(values)
        assert sum(v <= value for v in values) >= (p - 0.01) * len(values)


def test_bands_keep_their_rank_error(spark):
    rng = random.Random(4)
    rows = [("7", rng.randrange(4 * 86_400), rng.lognormvariate(0, 3), None) for _ in range(30_000)]
    rows += [(" 07", 5 * 86_400 + i, float(i % 3), None) for i in range(4_000)]
    rows += [("8", 86_400 * d, v, "x") for d, v in [(0, 1.0), (0, 1.0), (1, -999.0), (3, 2.0), (9, 4.0), (9, 5.0)]]
    rows += [("x", 0, 1.0, None), (None, 0, 1.0, None), ("9", None, 1.0, None), ("9", 0, None, None)]
    events = _events(spark, rows)
    groups = {}
    for asset, t, value, _ in rows:
        if asset in ("7", " 07", "8"):
            groups.setdefault((int(asset), (START + timedelta(seconds=t)).date().replace(day=1)), []).append(value)
    summaries = daily_summaries(events)
    assert summaries.selectExpr("max(size(ranked)) AS n").first()["n"] <= 200
    found = {(r["asset"], r["month"]): r for r in monthly_value_bands(summaries).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        _assert_band(values, found[key])
    # Summaries of two deliveries add up.
    halves = daily_summaries(events.where("Value < 1")).union(daily_summaries(events.where("Value >= 1")))
    for row in monthly_value_bands(halves).collect():
        _assert_band(groups[row["asset"], row["month"]], row)


def _least_runs(hours):
    """The best cut into runs among all cuts, as lists of hours."""
    count = sum(map(len, hours))
    if count == len(hours):
        return [hours]

    def spread(values):
        return sum((v - sum(values) / len(values)) ** 2 for v in values)

    penalty = 3 * math.log(len(hours)) * sum(map(spread, hours)) / (count - len(hours))
    best = None
    for k in range(len(hours)):
        for cuts in itertools.combinations(range(1, len(hours)), k):
            runs = [hours[a:b] for a, b in zip((0, *cuts), (*cuts, len(hours)))]
            total = sum(spread([v for h in run for v in h]) + penalty for run in runs)
            if best is None or total < best[0] - 1e-9:
                best = total, runs
    return best[1]


def test_level_shifts_equal_the_best_of_all_cuts(spark):
    rng = random.Random(5)
    series = {}
    for asset in range(30):
        level, hours = 20.0, {}
        for hour in sorted(rng.sample(range(60), rng.randint(1, 11))):
            level += rng.choice([0, 0, 0, 3, -8])
            noise = 0 if asset % 5 == 0 else 1
            hours[hour] = [level + noise * rng.gauss(0, 1) for _ in range(1 if asset % 7 == 0 else rng.randint(1, 4))]
        series[asset] = hours
    rows = [
        (f"0{asset}", hour * 3600 + i, value, None)
        for asset, hours in series.items() for hour, values in hours.items() for i, value in enumerate(values)
    ]
    ignored = [("1", 7, -999.0, None), ("99", 7, -999.0, None), ("x", 7, 5.0, None)]
    found = {}
    for r in level_shifts(_events(spark, rows + rows[::3] + ignored)).orderBy("asset", "run_from").collect():
        found.setdefault(r["asset"], []).append((r["run_from"].timestamp(), r["run_until"].timestamp(), r["readings"], r["level"]))
    assert found.keys() == series.keys()
    for asset, hours in series.items():
        names, expected = iter(hours), []
        for run in _least_runs(list(hours.values())):
            span = [next(names) for _ in run]
            values = [v for h in run for v in h]
            begin = START.timestamp()
            expected.append((begin + span[0] * 3600, begin + (span[-1] + 1) * 3600, len(values), pytest.approx(sum(values) / len(values))))
        assert found[asset] == expected, asset


def test_planted_shift_is_found_in_a_long_series(spark):
    rng = np.random.default_rng(6)
    rows = [("1", h * 3600 + i, float(rng.normal(50 + 4 * (h >= 900)))) for h in range(2_000) for i in range(3)]
    rows += [("2", h * 3600 + i, float(rng.normal(50))) for h in range(2_000) for i in range(3)]
    found = level_shifts(_events(spark, [(*r, None) for r in rows])).orderBy("asset", "run_from").collect()
    assert [r["asset"] for r in found] == [1, 1, 2]
    assert found[1]["run_from"].timestamp() == START.timestamp() + 900 * 3600


SALES = "price_paid int, transaction_date timestamp, paon string, saon string, street string, town_city string"


def test_price_index_equals_least_squares(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(500):
        years = rng.choice([(2000, 2001, 2002, 2004), (2006, 2007), (2009,)])
        house = f"{years[0]}-{rng.randrange(60)}"
        sold = datetime(rng.choice(years), 12, 31, 23, 30, tzinfo=timezone.utc)
        rows.append((rng.randint(50_000, 900_000), sold, house, rng.choice([None, "", "A"]), "HIGH ST", "X"))
    sold = rows[0][1]
    unusable = [(0, sold, "1", None, "S", "X"), (None, sold, "1", None, "S", "X"), (5, None, "1", None, "S", "X"), (5, sold, None, None, "S", "X")]
    found = {r["year"]: r for r in repeat_sales_index(spark.createDataFrame(rows + unusable, SALES)).collect()}
    years = sorted({r[1].year for r in rows})
    addresses = sorted({r[2:] for r in rows}, key=repr)
    design = np.zeros((len(rows), len(years) + len(addresses)))
    for i, r in enumerate(rows):
        design[i, years.index(r[1].year)] = design[i, len(years) + addresses.index(r[2:])] = 1
    numbers = np.linalg.lstsq(design, np.log([r[0] for r in rows]), rcond=None)[0]
    assert sorted(found) == years
    for i, year in enumerate(years):
        base = max(b for b in (2000, 2006, 2009) if b <= year)
        assert found[year]["base_year"] == base
        assert found[year]["sales"] == sum(r[1].year == year for r in rows)
        assert found[year]["price_index"] == pytest.approx(100 * math.exp(numbers[i] - numbers[years.index(base)]))


def test_price_index_recovers_known_prices_and_takes_empty_tables(spark):
    level = {1995: 1.0, 1996: 1.5, 1998: 3.0}
    rows = [(int(100_000 * h * f), datetime(y, 6, 1, tzinfo=timezone.utc), str(h), None, "S", "X") for h in range(1, 9) for y, f in level.items() if (h + y) % 3]
    found = repeat_sales_index(spark.createDataFrame(rows, SALES)).orderBy("year").collect()
    assert [(r["year"], round(r["price_index"], 6)) for r in found] == [(1995, 100), (1996, 150), (1998, 300)]
    assert repeat_sales_index(spark.createDataFrame([], SALES)).count() == 0
