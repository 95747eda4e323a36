import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.sources import generate_readings, read_landing, write_landing

START = dt.datetime(2019, 10, 1, 22, tzinfo=dt.timezone.utc)


def test_readings_do_not_depend_on_partitioning(spark):
    one = generate_readings(spark, START, hours=1, asset_count=5, seed=3, partitions=1)
    many = generate_readings(spark, START, hours=1, asset_count=5, seed=3, partitions=7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    other = generate_readings(spark, START, hours=1, asset_count=5, seed=4, partitions=1)
    assert sorted(map(tuple, one.collect())) != sorted(map(tuple, other.collect()))


def test_one_row_a_second_with_notes_every_thirteenth_second(spark):
    df = generate_readings(spark, START, hours=2, first_asset=100, asset_count=4)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("EventTs").alias("seconds"),
        F.min("EventTs").alias("first"),
        F.count("Description").alias("notes"),
        F.min("Value").alias("lo"),
        F.max("Value").alias("hi"),
    ).first()
    assert stats["n"] == stats["seconds"] == 7200
    assert stats["first"] == int(START.timestamp())
    assert stats["notes"] == 2 * 277
    assert 0.0 <= stats["lo"] and stats["hi"] < 1.0
    counts = {r["AssetNumber"]: r["count"] for r in df.groupBy("AssetNumber").count().collect()}
    assert set(counts) == {"100", "101", "102", "103"}
    assert all(1500 < c < 2100 for c in counts.values())
    note = df.where(F.col("Description").isNotNull()).first()
    assert note["Description"].endswith(note["AssetNumber"])


def test_generated_hours_land_as_hourly_files(spark, tmp_path):
    df = generate_readings(spark, START, hours=3, asset_count=3)
    out = str(tmp_path / "landing")
    write_landing(df, out, rows_per_file=3600)
    back = read_landing(spark, out)
    days = {(r["day"], r["count"]) for r in back.groupBy("day").count().collect()}
    assert days == {(1, 7200), (2, 3600)}
    files = [n for _, _, names in os.walk(out) for n in names if n.endswith(".csv")]
    assert len(files) >= 3
