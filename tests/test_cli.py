import os

import pytest

from landed_files import write_file
from tidemark.cli import run


@pytest.fixture
def landed(tmp_path):
    root = str(tmp_path / "ingest-data")
    # Readings are made up for the test.
    write_file(f"{root}/year=2019/month=10/day=01/a.csv",
               "asset,ts,value,comments\n1,1569888000,0.5,\n1,1569891600,1.5,\n2,1569888001,2.0,x\n")
    return root


def test_ingest_report_clone_delete_from_the_command_line(spark, tmp_path, landed):
    table = "silver.cli_events"
    run(["ingest", "--landing", landed, "--checkpoint", str(tmp_path / "ck"), "--table", table,
         "--location", str(tmp_path / "events"), "--query-name", "cli_ingest", "--available-now",
         "--archive-dir", str(tmp_path / "archive")], spark)
    out = str(tmp_path / "daily")
    run(["daily", "--table", table, "--output", out], spark)
    daily = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert [(a, v) for a, _, v in daily] == [("1", 1.0), ("2", 2.0)]
    hourly = run(["hourly", "--table", table, "--asset", "1"], spark).collect()
    assert [r["AverageValue"] for r in hourly] == [0.5, 1.5]
    clone = str(tmp_path / "clone")
    run(["clone", "--table", table, "--location", clone], spark)
    assert run(["delete", "--clone", clone, "--asset", "1"], spark).count() == 1
    assert run(["files", "--location", clone], spark).count() == 1
    lag = run(["quality", "late_reading_lag", "--table", table], spark).collect()
    assert [(r["lag_days"], r["rows"]) for r in lag] == [(0, 3)]
    land = str(tmp_path / "relanded")
    run(["land", "--table", table, "--output", land], spark)
    assert any(n.endswith(".csv") for _, _, names in os.walk(land) for n in names)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        run(["compact"])


def test_sandbox_and_namespaces_from_the_command_line(spark, tmp_path, landed):
    table = "silver.cli_sandbox"
    run(["ingest", "--landing", landed, "--checkpoint", str(tmp_path / "ck"), "--table", table,
         "--location", str(tmp_path / "events"), "--query-name", "cli_sandbox_ingest", "--available-now"], spark)
    # The login is made up for the test.
    out = run(["sandbox", "--table", table, "--user", "cli.user@x.test", "--users-root", str(tmp_path / "users")], spark)
    assert [tuple(r) for r in out.collect()] == [("cli_user_x_test", "1", 3, 1, 2, 2)]
    users = str(tmp_path / "users.parquet")
    spark.createDataFrame([("Ann.B@x.test",), ("ann_b_x_test",)], "user_name string").write.parquet(users)
    report = run(["namespaces", "--users", users, "--location-root", str(tmp_path / "ns")], spark).collect()
    assert [tuple(r) for r in report] == [("ann_b_x_test", 2)]
    assert spark.catalog.databaseExists("ann_b_x_test")
    spark.sql("DROP DATABASE ann_b_x_test")
