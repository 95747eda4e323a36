"""Notes beside readings and suspect sales, against plain loops over rows made up here."""

import random
import statistics
from datetime import datetime, timezone

import pytest

from tidemark.operators import readings_with_notes, suspect_sales


@pytest.mark.parametrize("span_seconds", [5, 21_600])
def test_latest_notes_equal_brute_force(spark, span_seconds):
    rng = random.Random(2)
    ids = ["7", "07", " 7 ", "8", "x", None]
    notes = [None] * 12 + ["", "restart", "Restart ", "é", "\U0001f600", "￿"]
    rows = [(rng.choice(ids), rng.choice([None, *range(-20, 60)]), rng.choice([None, 1.5, 2.5]), rng.choice(notes)) for _ in range(400)]
    events = spark.createDataFrame([*rows, rows[0]], "AssetNumber string, EventTs long, Value double, Description string")
    usable = [(int(a), ts, v, note) for a, ts, v, note in [*rows, rows[0]] if a not in (None, "x") and ts is not None]
    expected = []
    for asset, ts, value, _ in usable:
        known = [(t, n.encode(), n) for a, t, _, n in usable if a == asset and t <= ts and n is not None]
        last = max(known, default=(None, None, None))
        expected.append((asset, ts, value, last[2], last[0]))
    found = readings_with_notes(events, span_seconds).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_suspect_sales_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(500):
        price = rng.choice([None, 0, -5, 90, 1000, 1100, 1200, 10_000, 11_000, 200_000])
        sold = rng.choice([None, *(datetime(y, 12, 31, 23, tzinfo=timezone.utc) for y in (2001, 2002, 2003))])
        rows.append((str(i), price, sold, rng.choice(["A", "a", None, "lone" + str(i)]), rng.choice(["D", None])))
    sales = spark.createDataFrame(rows, "id string, price_paid int, transaction_date timestamp, town_city string, property_type string")
    groups = {}
    for _, price, sold, town, kind in rows:
        if price is not None and sold is not None:
            groups.setdefault((town, kind, sold.year), []).append(price)
    expected = []
    for i, price, sold, town, kind in rows:
        if price is not None and sold is not None:
            peers = groups[town, kind, sold.year]
            typical = statistics.median(peers)
            if price >= 10 * typical or 10 * price <= typical:
                expected.append((i, price, float(typical), len(peers)))
    assert sorted(map(tuple, suspect_sales(sales).collect())) == sorted(expected)
