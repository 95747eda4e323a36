"""Silences, trusted readings, standing sales and compaction on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import epoch_to_timestamp
from tidemark.operators import asset_silences, for_max_asset
from tidemark.plans.curate import curate_readings, curate_sales
from tidemark.plans.explore import explore_greatest_asset
from tidemark.schemas import PRICE_PAID_COLUMNS, PRICE_PAID_SCHEMA
from tidemark.tables import compact_table, read_clone, table_files

TEN = 1569924000  # 2019-10-01 10:00:00 UTC


def _events(spark, rows):
    raw = spark.createDataFrame(rows, "AssetNumber string, EventTs long, Value double, Description string")
    return raw.withColumn("EventDate", epoch_to_timestamp("EventTs"))


def test_silences_are_whole_runs_of_hours(spark):
    events = _events(
        spark,
        [
            ("7", TEN + 3599, 1.0, None),
            ("007", TEN + 3 * 3600, None, None),
            (" 7 ", TEN + 3 * 3600, 1.0, None),
            ("8", TEN + 5 * 3600 + 1, 1.0, None),
            ("9", 0, 1.0, None),
            ("#7", TEN + 9 * 3600, 1.0, None),
            (None, TEN + 9 * 3600, 1.0, None),
            ("7", None, 1.0, None),
        ],
    )
    got = {
        (r["asset"], r["begin"], r["end"], r["hours"])
        for r in asset_silences(events)
        .withColumns({"begin": F.unix_seconds("silent_from"), "end": F.unix_seconds("silent_until")})
        .collect()
    }
    assert got == {
        (7, TEN + 3600, TEN + 3 * 3600, 2),
        (7, TEN + 4 * 3600, None, 2),
        (9, 3600, None, TEN // 3600 + 5),
    }
    assert asset_silences(events.limit(0)).count() == 0


def test_trusted_readings_and_quarantine_add_up(spark, tmp_path):
    rows = [
        ("7", TEN, 1.0, None),
        ("007", TEN, 1.0, None),
        ("7", TEN, 1.0, "note"),
        ("7", TEN, -999.0, None),
        ("#7", TEN, 1.0, None),
        ("#7", TEN, 1.0, None),
        ("7", None, 1.0, None),
        ("7", TEN, None, None),
        ("12345678901234567890", TEN, 1.0, None),
    ]
    aside = str(tmp_path / "aside")
    trusted = curate_readings(_events(spark, rows), aside).collect()
    got = {(r["asset"], r["Value"], r["Description"]): r["copies"] for r in trusted}
    assert got == {(7, 1.0, None): 2, (7, 1.0, "note"): 1, (7, -999.0, None): 1}
    assert spark.read.parquet(aside).count() == 5


def test_only_settled_sales_stand(spark, tmp_path):
    def line(sale, price, status, town="TOWN"):
        values = dict.fromkeys(PRICE_PAID_COLUMNS) | {"id": sale, "price_paid": price, "town_city": town}
        return (*values.values(), status)

    lines = [
        line("added", 1, "A"), line("added", 1, "A"),
        line("changed", 1, "A"), line("changed", 2, "C"), line("changed", 2, "C"),
        line("deleted", 1, "A"), line("deleted", 2, "C"), line("deleted", 1, "D"),
        line("differs", 1, "A"), line("differs", 2, "C"), line("differs", None, "C"),
        line("unread", None, "A", None),
        line(None, 1, "A"), line("added", 5, "a"), line("added", 6, None),
    ]
    schema = T.StructType([*PRICE_PAID_SCHEMA.fields, T.StructField("record_status", T.StringType())])
    records = spark.createDataFrame(lines, schema)
    aside = str(tmp_path / "aside")
    standing = {r["id"]: r["price_paid"] for r in curate_sales(records, aside).collect()}
    assert standing == {"added": 1, "changed": 2, "unread": None}
    left = [(r["id"], r["price_paid"], r["record_status"]) for r in spark.read.parquet(aside).collect()]
    assert sorted(left, key=repr) == sorted(
        [("differs", 2, "C"), ("differs", None, "C"), (None, 1, "A"), ("added", 5, "a"), ("added", 6, None)], key=repr
    )


def test_compaction_keeps_rows_in_fewer_files(spark, tmp_path):
    small, packed, again = (str(tmp_path / name) for name in ("small", "packed", "again"))
    _events(spark, [(str(i % 3), TEN + i, 1.0, None) for i in range(40)]).repartition(8).write.parquet(small)
    reader = spark.read.parquet(small)
    rows = sorted(map(tuple, reader.collect()), key=repr)
    assert sorted(map(tuple, compact_table(spark, reader, packed).collect()), key=repr) == rows
    assert table_files(spark, packed).count() == 1
    assert sorted(map(tuple, reader.collect()), key=repr) == rows
    assert compact_table(spark, read_clone(spark, packed), again).count() == 40
    # Files that are each above the target stay apart.
    assert compact_table(spark, reader, str(tmp_path / "large"), target_bytes=1).count() == 40
    assert table_files(spark, str(tmp_path / "large")).count() <= 8
    empty = str(tmp_path / "empty")
    reader.limit(0).write.parquet(empty)
    assert compact_table(spark, spark.read.parquet(empty), str(tmp_path / "none")).columns == reader.columns


def test_greatest_asset_may_exceed_64_bits(spark):
    events = _events(spark, [("98765432109876543210", TEN, 1.0, None), ("098765432109876543210", TEN, 2.0, None)])
    assert for_max_asset(events).count() == 2


def test_explored_series_is_in_hour_order(spark):
    events = _events(
        spark, [("9", TEN + 7200, 4.0, None), ("9", TEN, 1.0, None), ("9", TEN + 5, 3.0, None), ("10", TEN, 8.0, None)]
    )
    directory = {name: F.lit(1) for name in ("IngestYear", "IngestMonth", "IngestDay")}
    greatest, series = explore_greatest_asset(events.withColumns(directory), show=True)
    assert greatest == "9"
    assert list(series["AverageValue"]) == pytest.approx([2.0, 4.0])
    assert [h.to_pydatetime() for h in series["EventDateHour"]] == [
        dt.datetime(2019, 10, 1, 10), dt.datetime(2019, 10, 1, 12)
    ]
    greatest, series = explore_greatest_asset(events.where("AssetNumber = 'none'"), show=False)
    assert greatest is None and len(series) == 0
