import os

import pytest

from landed_files import write_file
from tidemark.operators import clean_events
from tidemark.sources import read_landing, read_landing_stream
from tidemark.streaming import (
    MicroBatchRows,
    await_drained,
    catch_up,
    committed_batches,
    few_listing_tasks,
    micro_batch_admissions,
    start_ingest,
    stop_streams,
)


def _land(root, day, name, lines, header="asset,ts,value,comments"):
    """Land a file atomically: write a hidden name, then rename it."""
    folder = os.path.join(root, f"year=2019/month=10/day={day:02d}")
    hidden = write_file(os.path.join(folder, f".{name}.tmp"), header + "\n" + "".join(l + "\n" for l in lines))
    os.rename(hidden, os.path.join(folder, name))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def zone(tmp_path):
    root = str(tmp_path / "ingest-data")
    # Readings are made up for the test.
    _land(root, 1, "f1.csv", ["1,1569888000,0.5,", "2,1569888001,oops,note"])
    _land(root, 1, "f2.csv", ['"0 3",1569888002,1.5,"a, b"'])
    _land(root, 2, "f3.csv", [])
    _land(root, 2, "f4.csv", ["4,n/a,2.5,"])
    _land(root, 2, "f5.csv", ["5,1569974400,3.5,"])
    return root


def _ingest(spark, tmp_path, root, name, **kwargs):
    return start_ingest(
        spark, root, str(tmp_path / f"ckpt-{name}"), table=f"silver.{name}",
        location=str(tmp_path / f"table-{name}"), query_name=name, **kwargs,
    )


def test_stream_equals_batch_and_respects_the_cap(spark, tmp_path, zone):
    recorder = MicroBatchRows("capped")
    spark.streams.addListener(recorder)
    try:
        query = _ingest(spark, tmp_path, zone, "capped", available_now=True, max_files_per_trigger=2)
        await_drained(query, 300)
        rows = recorder.wait_for(committed_batches(spark, str(tmp_path / "ckpt-capped")))
    finally:
        spark.streams.removeListener(recorder)
    table = spark.table("silver.capped")
    assert _rows(table) == _rows(clean_events(read_landing(spark, zone)))
    report = micro_batch_admissions(spark, str(tmp_path / "ckpt-capped"), rows).collect()
    assert [(r["batch_id"], r["files"]) for r in report] == [(0, 2), (1, 2), (2, 1)]
    assert sum(r["rows"] for r in report) == 5


def test_restart_adds_only_new_files_and_resends_append_again(spark, tmp_path, zone):
    await_drained(_ingest(spark, tmp_path, zone, "resumed", available_now=True), 300)
    await_drained(_ingest(spark, tmp_path, zone, "resumed", available_now=True), 300)
    assert spark.table("silver.resumed").count() == 5
    _land(zone, 3, "f6.csv", ["6,1570060800,4.5,"])
    _land(zone, 3, "f6-resend.csv", ["6,1570060800,4.5,"])
    await_drained(_ingest(spark, tmp_path, zone, "resumed", available_now=True), 300)
    assert spark.table("silver.resumed").count() == 7


def test_processing_time_trigger_picks_up_files_landing_while_running(spark, tmp_path, zone):
    query = _ingest(spark, tmp_path, zone, "live", trigger_interval="1 second")
    try:
        query.processAllAvailable()
        assert spark.table("silver.live").count() == 5
        _land(zone, 3, "late.csv", ["7,1570060801,5.5,", "8,1570060802,6.5,"])
        query.processAllAvailable()
        assert spark.table("silver.live").count() == 7
    finally:
        assert stop_streams(spark, "live") == ["live"]
    assert not query.isActive


def test_unknown_source_options_are_rejected_before_start(spark, tmp_path, zone):
    with pytest.raises(ValueError, match="maxFilesPerTriger"):
        read_landing_stream(spark, zone, options={"maxFilesPerTriger": "5"})
    with pytest.raises(ValueError):
        read_landing_stream(spark, zone, max_files_per_trigger=0)
    with pytest.raises(ValueError, match="maxFilesPerTriger"):
        start_ingest(spark, zone, str(tmp_path / "never"), table="silver.never", source_options={"maxFilesPerTriger": "5"})
    assert not spark.catalog.tableExists("silver.never") and not os.path.exists(tmp_path / "never")


def test_new_files_with_old_modification_times_are_read(spark, tmp_path, zone):
    await_drained(_ingest(spark, tmp_path, zone, "aged", available_now=True), 300)
    before = spark.table("silver.aged").count()
    _land(zone, 5, "new.csv", ["9,1570147200,9.5,"])
    _land(zone, 5, "old.csv", ["9,1570147201,9.5,"])
    old = next(os.path.join(d, "old.csv") for d, _, names in os.walk(zone) if "old.csv" in names)
    os.utime(old, (1_000_000_000, 1_000_000_000))
    await_drained(_ingest(spark, tmp_path, zone, "aged", available_now=True), 300)
    assert spark.table("silver.aged").count() == before + 2


def test_new_checkpoint_on_a_filled_table_is_refused(spark, tmp_path, zone):
    await_drained(_ingest(spark, tmp_path, zone, "guarded", available_now=True), 300)
    with pytest.raises(ValueError, match="already holds"):
        start_ingest(spark, zone, str(tmp_path / "other-ckpt"), table="silver.guarded", query_name="guarded2")


def test_batch_of_header_only_files_appends_nothing(spark, tmp_path):
    root = str(tmp_path / "ingest-data")
    _land(root, 1, "empty1.csv", [])
    _land(root, 1, "empty2.csv", [], header="AssetNumber,Ts,Value,Description")
    recorder = MicroBatchRows("hollow")
    spark.streams.addListener(recorder)
    try:
        query = _ingest(spark, tmp_path, root, "hollow", available_now=True)
        await_drained(query, 300)
        rows = recorder.wait_for(committed_batches(spark, str(tmp_path / "ckpt-hollow")))
    finally:
        spark.streams.removeListener(recorder)
    assert spark.table("silver.hollow").count() == 0
    report = micro_batch_admissions(spark, str(tmp_path / "ckpt-hollow"), rows).collect()
    assert [(r["files"], r["rows"]) for r in report] == [(2, 0)]
    from tidemark.tables import table_files

    files = [r["path"] for r in table_files(spark, str(tmp_path / "table-hollow")).collect()]
    assert sum(spark.read.parquet(f).count() for f in files) == 0


def test_stop_mid_run_then_restart_keeps_every_line_once(spark, tmp_path, zone):
    from tidemark.streaming import await_committed_batches

    checkpoint = str(tmp_path / "ckpt-midrun")
    first = _ingest(spark, tmp_path, zone, "midrun", available_now=True, max_files_per_trigger=1)
    await_committed_batches(spark, first, checkpoint, 2, 300)
    stop_streams(spark, "midrun")
    assert 2 <= committed_batches(spark, checkpoint) and not first.isActive
    _land(zone, 4, "g1.csv", ["9,1570147200,9.5,"])
    second = _ingest(spark, tmp_path, zone, "midrun", available_now=True, max_files_per_trigger=1)
    await_drained(second, 300)
    expected = _rows(clean_events(read_landing(spark, zone)))
    assert _rows(spark.table("silver.midrun")) == expected
    assert len(expected) == 6


def test_admission_report_survives_source_log_compaction(spark, tmp_path):
    root = str(tmp_path / "ingest-data")
    # Twelve one-line files, one per micro-batch, so the source log compacts.
    for i in range(12):
        _land(root, 1 + i % 3, f"h{i:02d}.csv", [f"{i},{1569888000 + i},0.5,"])
    recorder = MicroBatchRows("compacted")
    spark.streams.addListener(recorder)
    try:
        query = _ingest(spark, tmp_path, root, "compacted", available_now=True, max_files_per_trigger=1, cluster_by_asset=False)
        await_drained(query, 600)
        checkpoint = str(tmp_path / "ckpt-compacted")
        rows = recorder.wait_for(committed_batches(spark, checkpoint))
    finally:
        spark.streams.removeListener(recorder)
    assert any(name.endswith(".compact") for name in os.listdir(os.path.join(checkpoint, "sources", "0")))
    report = micro_batch_admissions(spark, checkpoint, rows).collect()
    assert [(r["batch_id"], r["files"], r["rows"]) for r in report] == [(b, 1, 1) for b in range(12)]


def test_processed_files_can_be_archived_out_of_the_landing_zone(spark, tmp_path, zone):
    archive = str(tmp_path / "archive")
    query = _ingest(
        spark, tmp_path, zone, "archived", available_now=True, max_files_per_trigger=2,
        source_options={"cleanSource": "archive", "sourceArchiveDir": archive},
    )
    await_drained(query, 300)
    assert spark.table("silver.archived").count() == 5
    archived = [n for _, _, names in os.walk(archive) for n in names if n.endswith(".csv")]
    assert archived, "committed batches move their files to the archive"


def test_catching_up_does_not_wait_for_triggers(spark, tmp_path, zone):
    options = {
        "table": "silver.behind", "location": str(tmp_path / "table-behind"), "query_name": "behind",
        "trigger_interval": "1 hour", "max_files_per_trigger": 2,
    }
    checkpoint = str(tmp_path / "ckpt-behind")
    query = catch_up(spark, zone, checkpoint, **options)
    try:
        # Three capped micro-batches would take the trigger two hours.
        assert query.isActive and committed_batches(spark, checkpoint) == 3
        for i in range(3):
            _land(zone, 3, f"more{i}.csv", [f"7,{1570060801 + i},5.5,"])
        outrun, query = query, catch_up(spark, zone, checkpoint, running=query, **options)
        assert not outrun.isActive and query.isActive and query.name == "behind"
        assert committed_batches(spark, checkpoint) == 5
        assert _rows(spark.table("silver.behind")) == _rows(clean_events(read_landing(spark, zone)))
    finally:
        stop_streams(spark, "behind")


def test_a_backlog_is_listed_in_few_tasks(spark, tmp_path):
    zone, tasks = str(tmp_path / "ingest-data"), spark.sparkContext.defaultParallelism
    for i in range(40):
        _land(zone, 1, f"f{i}.csv", [f"1,{1569888000 + i},0.5,"])  # made up for the test
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    with few_listing_tasks(spark):
        query = _ingest(spark, tmp_path, zone, "listed", available_now=True)
        await_drained(query, 300)
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= tasks
    assert spark.table("silver.listed").count() == 40
