import datetime as dt

import duckdb
from pyspark.sql import functions as F

from landed_files import write_file
from tidemark.plans.users import (
    LOGIN_NAMESPACES_SQL,
    NAMESPACE_LOGINS_SQL,
    ensure_user_namespaces,
    login_namespaces,
    namespace_logins,
    read_workspace_users,
)
from tidemark.sources import read_price_paid


def test_price_paid_binds_by_position_and_nulls_bad_fields(spark, tmp_path):
    # Sale records are made up for the test.
    path = write_file(
        str(tmp_path / "pp.csv"),
        '"{A}","250000","2019-03-24 00:00","AB1 2CD","D","N","F","12","","HIGH ST, EAST","","TOWN","DIST","CO","A","A"\n'
        '"{B}","oops","unknown","ab1 2cd ","S","Y","L","","","O\'NEIL WAY","","","","","B","C"\n'
        '"{C}","3000000000","2019-02-30 00:00","","T","N","U","1","FLAT 2","CAFÉ ROW","","","","","A","D"\n'
        '"{D}","-5","","","F"\n'
        '"{E}","１２","2019-3-24 00:00","","F"\n'
        '"{F}"," 12","2019-03-24 00:00:00","","F"\n',
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {r["id"]: r for r in read_price_paid(spark, path).select(
            "*", F.unix_seconds("transaction_date").alias("secs")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == 6
    assert rows["{E}"]["price_paid"] is None and rows["{E}"]["transaction_date"] is None
    assert rows["{F}"]["price_paid"] is None and rows["{F}"]["transaction_date"] is None
    a = rows["{A}"]
    assert a["price_paid"] == 250000 and a["street"] == "HIGH ST, EAST" and a["saon"] is None
    assert a["secs"] == int(dt.datetime(2019, 3, 24, tzinfo=dt.timezone.utc).timestamp())
    assert rows["{B}"]["price_paid"] is None and rows["{B}"]["transaction_date"] is None
    assert rows["{B}"]["postcode"] == "ab1 2cd " and rows["{B}"]["street"] == "O'NEIL WAY"
    assert rows["{C}"]["price_paid"] is None and rows["{C}"]["transaction_date"] is None
    assert rows["{C}"]["street"] == "CAFÉ ROW"
    assert rows["{D}"]["price_paid"] == -5 and rows["{D}"]["county"] is None
    assert len(read_price_paid(spark, path).columns) == 14


def _duck(tables_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW workspace_users AS SELECT * FROM read_parquet('{tables_root}/sf0.001/workspace_users.parquet')")
    return con


def test_login_namespaces_match_sql(spark, tables_root):
    users = read_workspace_users(spark, f"{tables_root}/sf0.001")
    got = sorted(map(tuple, login_namespaces(users).collect()))
    assert got == sorted(_duck(tables_root).execute(LOGIN_NAMESPACES_SQL).fetchall())
    got = sorted(map(tuple, namespace_logins(users).collect()))
    assert got == sorted(_duck(tables_root).execute(NAMESPACE_LOGINS_SQL).fetchall())


def test_ensure_user_namespaces_is_idempotent(spark, tmp_path):
    # Logins are made up for the test.
    users = spark.createDataFrame([("A.B--c@x.test",), ("a_b_c_x_test",), ("zed",)], "user_name string")
    root = str(tmp_path / "ns")
    report = sorted(map(tuple, ensure_user_namespaces(spark, users, root).collect()))
    assert report == [("a_b_c_x_test", 2), ("zed", 1)]
    spark.sql("CREATE TABLE zed.keep (x INT) USING parquet")
    assert sorted(map(tuple, ensure_user_namespaces(spark, users, root).collect())) == report
    assert spark.catalog.tableExists("zed.keep")
    spark.sql("DROP TABLE zed.keep")
    spark.sql("DROP DATABASE zed")
    spark.sql("DROP DATABASE a_b_c_x_test")
