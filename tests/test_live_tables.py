"""Streams that remember: resent rows, and the daily report with its late rows."""

import os
import random
from datetime import date, datetime, timezone

import pytest

from landed_files import write_file
from tidemark.operators import clean_events
from tidemark.sources import read_landing
from tidemark.streaming import (
    await_drained,
    daily_report,
    read_daily_report,
    start_daily_report,
    start_ingest,
)

HEADER = "asset,ts,value,comments\n"


def land(root, name, landed_at, lines):
    """Land a file on 1 October 2019 whose time is ``landed_at`` (UTC)."""
    hidden = write_file(os.path.join(root, "year=2019/month=10/day=01", f".{name}"), HEADER + "".join(f"{x}\n" for x in lines))
    seconds = datetime.fromisoformat(landed_at).replace(tzinfo=timezone.utc).timestamp()
    os.utime(hidden, (seconds, seconds))
    os.rename(hidden, os.path.join(os.path.dirname(hidden), name))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "landing")


def test_resent_rows_are_stored_once_within_the_window(spark, tmp_path, root):
    def ingest():
        query = start_ingest(
            spark, root, str(tmp_path / "checkpoint"), table="silver.once", location=str(tmp_path / "once"),
            query_name="once", available_now=True, max_files_per_trigger=1, resend_window="2 days",
        )
        await_drained(query, 300)
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").find("RocksDB") < 0
        return sorted((tuple(r)[:6] for r in spark.table("silver.once").collect()), key=repr)

    # Readings are made up for the test; times are 2019-10-01, or missing, or 0.
    first = ["1,1569888000,0.5,", "1,1569888000,0.5,", "1,1569888000,-0.0,a", "1,1569888000,0.0,a", ",n/a,oops,", "01,1569888000,0.5,", "2,0,1,x"]
    land(root, "a.csv", "2019-10-01T01:00:00", first)
    land(root, "a-resend.csv", "2019-10-01T02:00:00", [*first, "3,1569888000,7,"])
    stored = ingest()
    every = {tuple(r)[:6] for r in clean_events(read_landing(spark, root)).collect()}
    assert len(stored) == len(set(stored)) == len(every) == 6
    # A restart remembers, and other spellings and very late times are rows of their own.
    land(root, "b.csv", "2019-10-02T12:00:00", [*first, "1,1538352000,0.5,late"])
    assert len(ingest()) == 7
    # Long after the window the rows may come again; nothing else is lost.
    land(root, "c.csv", "2019-10-20T00:00:00", ["4,1569888000,1,"])
    land(root, "d.csv", "2019-10-21T00:00:00", ["5,1569888000,1,", "4,1569888000,1,"])
    assert {r[0] for r in ingest()} == {None, "01", "1", "2", "3", "4", "5"}
    assert spark.table("silver.once").count() == 9


def test_state_lies_in_few_partitions(spark, tmp_path, root, monkeypatch):
    monkeypatch.setattr("tidemark.streaming.ingest.STATE_PARTITIONS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) > 3
    land(root, "a.csv", "2019-10-01T01:00:00", ["1,1569888000,0.5,"])
    query = start_ingest(
        spark, root, str(tmp_path / "checkpoint"), table="silver.few", location=str(tmp_path / "few"),
        query_name="few", available_now=True, resend_window="2 days",
    )
    await_drained(query, 300)
    assert sorted(p for p in os.listdir(tmp_path / "checkpoint/state/0") if p.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_daily_report_follows_the_files_and_counts_late_rows(spark, tmp_path, root):
    report = str(tmp_path / "report")

    def run():
        query = start_daily_report(
            spark, root, str(tmp_path / "checkpoint"), report, available_now=True, max_files_per_trigger=1, merge_every=2
        )
        await_drained(query, 300)
        return sorted((tuple(r) for r in read_daily_report(spark, report).collect()), key=repr)

    day = date(2019, 10, 1)
    # Readings are made up for the test.
    land(root, "a.csv", "2019-10-01T01:00:00", ["1,1569888000,1,", "1,1569888001,3,", "1,1569888001,oops,", ",1569888000,5,", "1,n/a,9,"])
    assert run() == [("1", day, 2.0, 2.0, 0), (None, day, 5.0, 5.0, 0)]
    land(root, "b.csv", "2019-10-02T05:59:59", ["1,1569888000,5,"])
    land(root, "c.csv", "2019-10-02T06:00:00", ["1,1569888000,7,", "1,1569888000,oops,", "2,1569888000,4,"])
    expected = [("1", day, 4.0, 3.0, 2), ("2", day, 4.0, None, 1), (None, day, 5.0, 5.0, 0)]
    assert run() == expected
    assert run() == expected


def test_a_micro_batch_that_runs_again_counts_once(spark, tmp_path):
    rows = [("1", 1569888000, 2.0, datetime(2019, 10, 1, 12, tzinfo=timezone.utc))]
    batch = spark.createDataFrame(rows, "AssetNumber string, Ts long, Value double, landed_at timestamp")
    for number in [0, 0, 1, 1, 2, 2]:
        daily_report.record_batch(batch, number, str(tmp_path), merge_every=2)
    unfinished = tmp_path / "batch=3" / "0"
    unfinished.mkdir(parents=True)
    assert daily_report._sums(spark, str(tmp_path)).first()["readings"] == 3


def _alarms_second_by_second(rows, limit, end):
    """Brute force: ``rows`` are (asset, reading, landed) in seconds."""
    found = []
    for asset in {r[0] for r in rows}:
        own, overdue = [r for r in rows if r[0] == asset and r[1] <= r[2]], False
        for now in range(min((r[2] for r in own), default=end + 1), end + 1):
            last = max(r[1] for r in own if r[2] <= now)
            if last + limit <= now and not overdue:
                found.append((asset, last, now))
            overdue = last + limit <= now
    return sorted(found)
