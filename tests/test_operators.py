import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.functions import epoch_to_date_key, epoch_to_timestamp
from tidemark.operators import (
    daily_average,
    directory_date_mismatch,
    for_asset,
    for_asset_numeric,
    for_max_asset,
    hourly_average,
    hourly_average_all_assets,
    max_asset,
    null_field_report,
    pick_asset,
    preview,
    repeated_readings,
    row_count,
)
from tidemark.schemas import EVENTS_SCHEMA

DAY = 1569888000  # 2019-10-01 00:00:00 UTC

# (asset, seconds, value, description, directory day); made up for the test.
RAW = [
    ("42", DAY + 10, 1.0, None, 1),
    ("042", DAY + 20, 3.0, None, 1),
    ("x", DAY + 30, 5.0, "it's", 1),
    ("42", DAY + 3600 * 5, None, None, 1),
    ("42", DAY + 86400 - 1, 2.0, None, 2),  # late: 1 October under day=02
    ("42", DAY + 86400 - 1, 2.0, None, 2),  # repeated line
    ("42", DAY + 86400 - 1, 2.0, None, 3),  # resent file under another day
    (None, DAY + 40, 7.0, None, 1),
    ("9", None, 4.0, None, 2),
    ("100", DAY + 86400 + 5, -999.0, None, 2),
    ("a'b", DAY + 50, 0.5, None, 1),
]


@pytest.fixture(scope="module")
def events(spark):
    raw = spark.createDataFrame(RAW, "AssetNumber string, Ts long, Value double, Description string, day int")
    return raw.select(
        "AssetNumber",
        F.col("Ts").alias("EventTs"),
        epoch_to_timestamp("Ts").alias("EventDate"),
        epoch_to_date_key("Ts").alias("DateKey"),
        "Value",
        "Description",
        F.lit(2019).alias("IngestYear"),
        F.lit(10).alias("IngestMonth"),
        F.col("day").alias("IngestDay"),
    )


def test_string_and_numeric_asset_filters(spark, events):
    assert for_asset(events, "42").count() == 5
    assert for_asset_numeric(events, 42).count() == 6
    assert for_asset(events, "a'b").count() == 1
    assert for_asset(events, "' OR '1'='1").count() == 0


def test_string_equality_reaches_the_parquet_scan(spark, events, tmp_path):
    path = str(tmp_path / "events")
    events.write.parquet(path)
    plan = for_asset(spark.read.parquet(path), "42")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(AssetNumber,42)" in plan


def test_max_asset_is_string_order(spark, events):
    assert max_asset(events).first()["max_asset"] == "x"
    numeric = events.where(F.col("AssetNumber") != "x").where(F.col("AssetNumber") != "a'b")
    assert max_asset(numeric).first()["max_asset"] == "9"
    assert [r["AssetNumber"] for r in for_max_asset(numeric).collect()] == ["9"]


def test_max_asset_rows_empty_when_max_is_not_a_numeral_or_table_empty(spark, events):
    assert for_max_asset(events).count() == 0
    empty = spark.createDataFrame([], EVENTS_SCHEMA)
    assert for_max_asset(empty).count() == 0
    assert max_asset(empty).first()["max_asset"] is None
    assert pick_asset(empty).count() == 0


def test_pick_asset_is_least_string(spark, events):
    assert pick_asset(events).first()["asset"] == "042"


def test_daily_average_matches_brute_force_and_order(spark, events):
    sums = defaultdict(lambda: [0.0, 0])
    for asset, ts, value, _, _ in RAW:
        day = None if ts is None else dt.datetime.fromtimestamp(ts, dt.timezone.utc).date()
        acc = sums[(asset, day)]
        if value is not None:
            acc[0] += value
            acc[1] += 1
    expected = {k: (v[0] / v[1] if v[1] else None) for k, v in sums.items()}
    rows = daily_average(events).collect()
    assert {(r["AssetNumber"], r["Date"]): r["AvgValue"] for r in rows} == pytest.approx(expected)
    keys = [(r["Date"] is not None, r["Date"], r["AssetNumber"] is not None, r["AssetNumber"] or "") for r in rows]
    assert keys == sorted(keys)


def test_hourly_average_skips_empty_hours_and_keeps_spellings(spark, events):
    rows = hourly_average(events, 42).collect()
    got = [(r["AssetNumber"], r["EventDateHour"].hour, r["AverageValue"]) for r in rows]
    assert ("42", 5, None) in got
    assert {g[0] for g in got} == {"42", "042"}
    assert len(got) == 4
    all_assets = hourly_average_all_assets(events).where(F.col("AssetNumber").isin("42", "042"))
    assert sorted(map(tuple, all_assets.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_repeated_readings_ignore_directories_and_match_nulls(spark, events):
    rows = repeated_readings(events).collect()
    assert [(r["AssetNumber"], r["EventTs"], r["copies"]) for r in rows] == [("42", DAY + 86400 - 1, 3)]


def test_null_field_report_and_row_count(spark, events):
    report = {r["IngestDay"]: r for r in null_field_report(events).collect()}
    assert report[1]["rows"] == 6 and report[1]["null_asset"] == 1 and report[1]["null_value"] == 1
    assert report[2]["null_ts"] == 1
    assert row_count(events).first()["events"] == len(RAW)


def test_directory_date_mismatch(spark, events):
    rows = directory_date_mismatch(events).collect()
    assert sorted((r["AssetNumber"], r["IngestDay"]) for r in rows) == [("42", 2), ("42", 2), ("42", 3)]


def test_preview_is_repeatable_top_k(spark, events):
    rows = preview(events, 3).collect()
    assert rows[0]["EventTs"] is None
    assert [r["EventTs"] for r in rows[1:]] == [DAY + 10, DAY + 20]
    assert "TakeOrderedAndProject" in preview(events, 3)._jdf.queryExecution().executedPlan().toString()


def test_asset_daily_extremes_brute_force(spark, events):
    from tidemark.operators import asset_daily_extremes

    groups = defaultdict(list)
    for asset, ts, value, _, _ in RAW:
        day = None if ts is None else dt.datetime.fromtimestamp(ts, dt.timezone.utc).date()
        groups[(asset, day)].append(value)
    got = {(r["AssetNumber"], r["Date"]): r for r in asset_daily_extremes(events).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        present = [v for v in values if v is not None]
        row = got[key]
        assert row["rows"] == len(values) and row["readings"] == len(present)
        assert row["min_value"] == (min(present) if present else None)
        assert row["max_value"] == (max(present) if present else None)


def test_late_reading_lag(spark, events):
    from tidemark.operators import late_reading_lag

    got = sorted((r["IngestDay"], r["lag_days"], r["rows"]) for r in late_reading_lag(events).collect())
    assert got == [(1, 0, 6), (2, 0, 1), (2, 1, 2), (3, 2, 1)]


def test_town_year_prices(spark):
    import datetime as dt2

    from tidemark.operators import town_year_prices

    # Sales are made up for the test.
    t = dt2.datetime(2019, 3, 24, tzinfo=dt2.timezone.utc)
    rows = [("BIG", 100, t), ("BIG", 300, t), ("BIG", 200, t), ("SMALL", 50, t), ("BIG", None, t), (None, 7, t)]
    sales = spark.createDataFrame(rows, "town_city string, price_paid int, transaction_date timestamp")
    got = sorted(map(tuple, town_year_prices(sales).collect()))
    assert got == [("BIG", 2019, 3, 200.0, 200), ("SMALL", 2019, 1, 50.0, 50)]
