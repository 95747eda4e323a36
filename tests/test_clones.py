import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.functions import epoch_to_date_key, epoch_to_timestamp
from tidemark.plans.sandbox import sandbox_clone_delete
from tidemark.tables import (
    asset_equals,
    deep_clone,
    delete_where,
    isolation_report,
    read_clone,
    shallow_clone,
    table_files,
)
from tidemark.tables import clones as clone_module


def _events(spark, rows):
    raw = spark.createDataFrame(rows, "AssetNumber string, Ts long, Value double")
    return raw.select(
        "AssetNumber",
        F.col("Ts").alias("EventTs"),
        epoch_to_timestamp("Ts").alias("EventDate"),
        epoch_to_date_key("Ts").alias("DateKey"),
        "Value",
        F.lit(None).cast("string").alias("Description"),
        F.lit(2019).alias("IngestYear"),
        F.lit(10).alias("IngestMonth"),
        F.lit(1).alias("IngestDay"),
    )


@pytest.fixture
def source(spark, tmp_path):
    path = str(tmp_path / "source")
    # Two files; the NULL id row must survive every delete.
    _events(spark, [("a", 1, 1.0), ("b", 2, 2.0), (None, 3, 3.0)]).coalesce(1).write.parquet(path)
    _events(spark, [("c", 4, 4.0), ("c", 5, 5.0)]).coalesce(1).write.mode("append").parquet(path)
    return path


def _snapshot(path):
    return sorted((n, os.path.getsize(os.path.join(path, n)), os.path.getmtime(os.path.join(path, n)))
                  for n in os.listdir(path))


def test_shallow_clone_copies_nothing_and_is_frozen(spark, source, tmp_path):
    location = str(tmp_path / "clone")
    clone = shallow_clone(spark, spark.read.parquet(source), location)
    assert clone.count() == 5
    assert table_files(spark, location).count() == 0
    _events(spark, [("d", 6, 6.0)]).write.mode("append").parquet(source)
    again = shallow_clone(spark, spark.read.parquet(source), location)
    assert again.count() == 5
    assert spark.read.parquet(source).count() == 6


def test_delete_rewrites_only_hit_files_and_leaves_source(spark, source, tmp_path):
    location = str(tmp_path / "clone")
    shallow_clone(spark, spark.read.parquet(source), location)
    before = _snapshot(source)
    after = delete_where(spark, location, asset_equals("c"))
    assert sorted(r["EventTs"] for r in after.collect()) == [1, 2, 3]
    rewritten = table_files(spark, location).collect()
    assert len(rewritten) == 1 and rewritten[0]["bytes"] > 0
    assert _snapshot(source) == before
    assert spark.read.parquet(source).count() == 5
    # No match, and the same key twice, change nothing.
    assert delete_where(spark, location, asset_equals("zzz")).count() == 3
    assert delete_where(spark, location, asset_equals("c")).count() == 3
    report = {r["side"]: (r["matching"], r["total"]) for r in isolation_report(
        spark.read.parquet(source), read_clone(spark, location), asset_equals("c")).collect()}
    assert report == {"source": (2, 5), "clone": (0, 3)}


def test_delete_keeps_null_ids_and_empty_clone_still_reads(spark, source, tmp_path):
    location = str(tmp_path / "clone")
    shallow_clone(spark, spark.read.parquet(source), location)
    for key in ["a", "b", "c"]:
        delete_where(spark, location, asset_equals(key))
    left = read_clone(spark, location).collect()
    assert [r["AssetNumber"] for r in left] == [None]
    delete_where(spark, location, F.col("EventTs").isNotNull())
    empty = read_clone(spark, location)
    assert empty.count() == 0 and len(empty.columns) == 9


def test_quotes_in_key_are_data(spark, source, tmp_path):
    location = str(tmp_path / "clone")
    shallow_clone(spark, spark.read.parquet(source), location)
    assert delete_where(spark, location, asset_equals("a' OR '1'='1")).count() == 5


def test_failed_delete_leaves_clone_as_it_was(spark, source, tmp_path, monkeypatch):
    location = str(tmp_path / "clone")
    shallow_clone(spark, spark.read.parquet(source), location)
    fixed = uuid.UUID(int=7)
    os.makedirs(f"{location}/{clone_module.DATA_DIR_PREFIX}{fixed.hex}")
    monkeypatch.setattr(clone_module.uuid, "uuid4", lambda: fixed)
    with pytest.raises(Exception):
        delete_where(spark, location, asset_equals("c"))
    assert read_clone(spark, location).count() == 5


def test_lost_source_file_breaks_shallow_but_not_deep_clone(spark, source, tmp_path):
    shallow = str(tmp_path / "shallow")
    deep = str(tmp_path / "deep")
    shallow_clone(spark, spark.read.parquet(source), shallow)
    deep_clone(spark, spark.read.parquet(source), deep)
    assert table_files(spark, deep).count() >= 1
    victim = [n for n in os.listdir(source) if n.endswith(".parquet")][0]
    os.remove(os.path.join(source, victim))
    with pytest.raises(Exception):
        read_clone(spark, shallow).count()
    assert read_clone(spark, deep).count() == 5


def test_sandbox_routine_reports_and_cleans_up(spark, source, tmp_path):
    users_root = str(tmp_path / "users")
    # The login is made up for the test.
    out = sandbox_clone_delete(spark, spark.read.parquet(source), users_root, user="a.b--c@x.org").collect()
    assert [tuple(r) for r in out] == [("a_b_c_x_org", "a", 5, 4, 1, 1)]
    assert not spark.catalog.databaseExists("a_b_c_x_org")
    assert spark.read.parquet(source).count() == 5
    assert not any(os.scandir(os.path.join(users_root, "a_b_c_x_org")))
    shutil.rmtree(users_root)


def test_sql_over_both_names_shows_what_a_delete_changed(spark, source, tmp_path):
    from tidemark.plans.sandbox import asset_counts, open_sandbox, sandbox_asset_counts
    from tidemark.tables import delete_from_clone, drop_database, drop_table, ensure_database, ensure_table

    table, users_root = spark.read.parquet(source), str(tmp_path / "users")
    ensure_database(spark, "plant", str(tmp_path / "plant.db"))
    ensure_table(spark, "plant.readings", source)
    rows = {r["AssetNumber"]: r["count"] for r in table.groupBy("AssetNumber").count().collect()}
    try:
        with open_sandbox(spark, table, users_root, "erin") as name:
            before = {tuple(r) for r in asset_counts(spark, "plant.readings", name).collect()}
            delete_from_clone(spark, name, asset_equals("a"))
            after = {tuple(r) for r in asset_counts(spark, "plant.readings", name).collect()}
        assert before == {(a, n, n) for a, n in rows.items()}
        assert after == {(a, n, 0 if a == "a" else n) for a, n in rows.items()}
        found = sandbox_asset_counts(spark, "plant.readings", table, users_root, str(tmp_path / "report"), "erin")
        assert {tuple(r) for r in found.collect()} == after
        assert not spark.catalog.databaseExists("erin")
    finally:
        drop_table(spark, "plant.readings")
        drop_database(spark, "plant")


def test_clustered_ingest_lets_a_delete_rewrite_few_files(spark, tmp_path):
    from landed_files import write_file
    from tidemark.streaming import await_drained, start_ingest

    root = str(tmp_path / "ingest-data")
    # Readings are made up for the test: eight assets spread over four files.
    for f in range(4):
        lines = "".join(f"{a},{1569888000 + f * 100 + a},0.5,\n" for a in range(10, 18))
        write_file(f"{root}/year=2019/month=10/day=01/f{f}.csv", "asset,ts,value,comments\n" + lines)
    location = str(tmp_path / "events")
    # So few rows would otherwise be joined into a single file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        query = start_ingest(spark, root, str(tmp_path / "ckpt"), table="silver.clustered", location=location,
                             query_name="clustered", available_now=True)
        await_drained(query, 300)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    source = spark.read.parquet(location)
    assert source.count() == 32
    clone = str(tmp_path / "clone")
    shallow_clone(spark, source, clone)
    delete_where(spark, clone, asset_equals("13"))
    assert read_clone(spark, clone).count() == 28
    rewritten = len(table_files(spark, clone).collect())
    shared = len(clone_module.clone_files(spark, clone)) - rewritten
    assert rewritten == 1 and shared >= 2


@pytest.mark.parametrize("folder", ["with space", "100% sure", "a%20b"])
def test_clone_delete_and_file_list_work_on_any_path(spark, source, tmp_path, folder):
    moved = str(tmp_path / folder / "events")
    spark.read.parquet(source).write.parquet(moved)
    for make in (shallow_clone, deep_clone):
        clone = str(tmp_path / folder / make.__name__)
        assert make(spark, spark.read.parquet(moved), clone).count() == 5
        assert delete_where(spark, clone, asset_equals("a")).count() == 4
        assert table_files(spark, clone).count() >= 1
    assert table_files(spark, moved).count() >= 1


def test_selection_of_rows_is_no_source_for_a_shallow_clone(spark, source, tmp_path):
    with pytest.raises(ValueError, match="whole table"):
        shallow_clone(spark, spark.read.parquet(source).where(asset_equals("a")), str(tmp_path / "clone"))


def test_sandbox_leaves_tables_of_the_user_alone(spark, source, tmp_path):
    spark.sql(f"CREATE DATABASE carol LOCATION '{tmp_path}/carol.db'")
    spark.range(2).write.saveAsTable("carol.events")
    with pytest.raises(ValueError, match="not a sandbox clone"):
        sandbox_clone_delete(spark, spark.read.parquet(source), str(tmp_path / "users"), user="carol")
    assert spark.table("carol.events").count() == 2
    # With another table in the namespace the routine works, and the namespace stays.
    out = sandbox_clone_delete(spark, spark.read.parquet(source), str(tmp_path / "users"), user="carol", table="copy")
    assert out.first()["removed"] == 1 and spark.table("carol.events").count() == 2
    spark.sql("DROP DATABASE carol CASCADE")


def test_sql_reads_the_current_rows_of_a_named_clone(spark, source, tmp_path):
    from tidemark.tables import delete_from_clone, drop_database, drop_table, ensure_database, register_clone

    location = str(tmp_path / "a clone")
    shallow_clone(spark, spark.read.parquet(source), location)
    ensure_database(spark, "dora", str(tmp_path / "dora.db"))
    register_clone(spark, "dora.events", location)
    counts = "SELECT AssetNumber, count(*) AS n FROM dora.events GROUP BY 1"
    assert {r["AssetNumber"]: r["n"] for r in spark.sql(counts).collect()} == {"a": 1, "b": 1, "c": 2, None: 1}
    delete_from_clone(spark, "dora.events", asset_equals("a"))
    assert {r["AssetNumber"]: r["n"] for r in spark.sql(counts).collect()} == {"b": 1, "c": 2, None: 1}
    for victim in os.listdir(source):
        if victim.endswith(".parquet"):
            os.remove(os.path.join(source, victim))
    with pytest.raises(Exception):
        spark.sql(counts).collect()
    emptied = str(tmp_path / "emptied")
    deep_clone(spark, _events(spark, [("a", 1, 1.0)]), emptied)
    register_clone(spark, "dora.emptied", emptied)
    delete_from_clone(spark, "dora.emptied", F.lit(True))
    assert spark.sql("SELECT * FROM dora.emptied").collect() == []
    drop_table(spark, "dora.emptied")
    drop_table(spark, "dora.events")
    drop_database(spark, "dora")


def test_sql_scans_a_folder_once_however_many_files_it_has(spark, tmp_path):
    from tidemark.tables import drop_database, drop_table, ensure_database, register_clone

    ensure_database(spark, "erin", str(tmp_path / "erin.db"))
    scans = set()
    for files in (1, 9):
        folder, location = str(tmp_path / f"a+b %41 {files}"), str(tmp_path / f"clone {files}")
        rows = _events(spark, [(str(i), i, 1.0) for i in range(40)])
        rows.repartition(files).write.parquet(folder)
        shallow_clone(spark, spark.read.parquet(folder), location)
        register_clone(spark, "erin.events", location)
        rows.write.mode("append").parquet(folder)  # not in the clone
        found = spark.sql("SELECT AssetNumber FROM erin.events")
        assert sorted(int(r[0]) for r in found.collect()) == list(range(40))
        scans.add(found._jdf.queryExecution().optimizedPlan().toString().count("Relation"))
        lost = read_clone(spark, location).inputFiles()[0].rpartition("/")[2]
        os.remove(os.path.join(folder, lost))
        with pytest.raises(Exception, match="files of the clone are missing"):
            spark.sql("SELECT AssetNumber FROM erin.events").collect()
        drop_table(spark, "erin.events")
    assert len(scans) == 1
    drop_database(spark, "erin")


def test_uncommitted_version_left_by_a_crash_is_skipped(spark, source, tmp_path):
    location = str(tmp_path / "clone")
    shallow_clone(spark, spark.read.parquet(source), location)
    # A version folder without its commit marker, as a crash mid-write leaves it.
    os.makedirs(f"{location}/{clone_module.MANIFEST_DIR}/v{1:020d}")
    assert read_clone(spark, location).count() == 5
    assert delete_where(spark, location, asset_equals("c")).count() == 3
    assert clone_module.committed_versions(spark, location) == [0, 2]


def test_sandbox_reuses_a_clone_left_by_an_interrupted_run(spark, source, tmp_path):
    from tidemark.tables.catalog import CLONE_LOCATION_PROPERTY, ensure_database, ensure_table

    users_root = str(tmp_path / "users")
    left = str(tmp_path / "left-behind")
    # An earlier run registered its clone and deleted 'a', then stopped.
    shallow_clone(spark, spark.read.parquet(source), left)
    delete_where(spark, left, asset_equals("a"))
    ensure_database(spark, "bob", str(tmp_path / "bob.db"))
    ensure_table(spark, "bob.events", left, properties={CLONE_LOCATION_PROPERTY: left})
    out = sandbox_clone_delete(spark, spark.read.parquet(source), users_root, user="bob").collect()
    assert [tuple(r) for r in out] == [("bob", "b", 4, 3, 1, 1)]
    assert not spark.catalog.databaseExists("bob")
    assert os.path.isdir(left)


def test_table_files_are_absolute_paths_that_exist(spark, source, tmp_path):
    rows = table_files(spark, source).collect()
    assert rows and all(os.path.isabs(r["path"]) and os.path.isfile(r["path"]) for r in rows)
    assert spark.read.parquet(*[r["path"] for r in rows]).count() == 5


def test_sorted_deep_clone_keeps_rows_and_orders_each_file(spark, source, tmp_path):
    import pyarrow.parquet as pq

    location = str(tmp_path / "sorted")
    clone = deep_clone(spark, spark.read.parquet(source), location, sort_within=("AssetNumber", "EventTs"))
    assert sorted(map(tuple, clone.collect()), key=repr) == sorted(
        map(tuple, spark.read.parquet(source).collect()), key=repr
    )
    for row in table_files(spark, location).collect():
        ids = pq.read_table(row["path"], columns=["AssetNumber"]).column(0).to_pylist()
        present = [i for i in ids if i is not None]
        assert present == sorted(present) and ids[: ids.count(None)] == [None] * ids.count(None)


@pytest.mark.parametrize(
    "change",
    [
        lambda t: t.withColumn("Value", F.col("Value") * 2),
        lambda t: t.withColumnRenamed("Value", "Other"),
        lambda t: t.drop("Value"),
        lambda t: t.withColumn("more", F.lit(1)),
        lambda t: t.where("Value > 0"),
        lambda t: t.limit(1),
        lambda t: t.union(t),
    ],
)
def test_shallow_clone_refuses_a_changed_table(spark, tmp_path, change):
    table = str(tmp_path / "table")
    spark.createDataFrame([("1", 1.0), ("2", 2.0)], "AssetNumber string, Value double").write.parquet(table)
    with pytest.raises(ValueError, match="shallow clone"):
        shallow_clone(spark, change(spark.read.parquet(table)), str(tmp_path / "clone"))
