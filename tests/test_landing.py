import os

from pyspark.sql import functions as F

from landed_files import write_file
from tidemark.operators import clean_events, landing_partitions
from tidemark.sources import landing_file_list, read_landing, write_landing


def _zone(tmp_path):
    root = str(tmp_path / "ingest-data")
    # Readings and notes are made up for the test.
    write_file(
        f"{root}/year=2019/month=10/day=02/a.csv",
        "AssetNumber,Ts,Value,Description\r\n"  # other header names: fields bind by position
        "15820,1569974399,0.25,\r\n"  # late: 1 October under day=02
        '" 15820 ",+1569974400,8.5e-7,""\r\n'  # padded id kept, quoted empty is NULL
        '015820,1569900000.0,oops,"said ""hi"", then left"\r\n'  # bad time and value become NULL
        ',n/a,-999," edge "\r\n'  # empty id is NULL; sentinel kept; edge spaces kept
        "x,0,0.5,東京 note\r\n",
    )
    write_file(f"{root}/year=2019/month=10/day=02/b.csv", " asset , ts , value , comments \n")
    write_file(f"{root}/year=2019/month=10/day=03/c.csv", "asset,ts,value,comments\n9,1570060800,1.0,n\n")
    return root


def test_fields_bind_by_position_and_bad_fields_become_null(spark, tmp_path):
    rows = read_landing(spark, _zone(tmp_path)).orderBy("day", "Ts").collect()
    by_asset = {r["AssetNumber"]: r for r in rows}
    assert len(rows) == 6
    assert by_asset["15820"]["Ts"] == 1569974399 and by_asset["15820"]["Description"] is None
    assert by_asset[" 15820 "]["Ts"] == 1569974400 and by_asset[" 15820 "]["Value"] == 8.5e-7
    assert by_asset[" 15820 "]["Description"] is None
    assert by_asset["015820"]["Ts"] is None and by_asset["015820"]["Value"] is None
    assert by_asset["015820"]["Description"] == 'said "hi", then left'
    assert by_asset[None]["Ts"] is None and by_asset[None]["Value"] == -999.0
    assert by_asset[None]["Description"] == " edge "
    assert by_asset["x"]["Description"] == "東京 note"
    assert {(r["year"], r["month"], r["day"]) for r in rows} == {(2019, 10, 2), (2019, 10, 3)}


def test_clean_keeps_directory_values_of_late_readings(spark, tmp_path):
    rows = clean_events(read_landing(spark, _zone(tmp_path))).collect()
    late = [r for r in rows if r["AssetNumber"] == "15820"][0]
    assert late["DateKey"] == 20191001 and late["IngestDay"] == 2
    assert [r for r in rows if r["AssetNumber"] == " 15820 "][0]["DateKey"] == 20191002
    epoch = [r for r in rows if r["AssetNumber"] == "x"][0]
    assert epoch["DateKey"] == 19700101
    no_time = [r for r in rows if r["AssetNumber"] == "015820"][0]
    assert no_time["EventDate"] is None and no_time["DateKey"] is None
    assert [f.name for f in clean_events(read_landing(spark, _zone(tmp_path))).schema.fields] == [
        "AssetNumber", "EventTs", "EventDate", "DateKey", "Value", "Description",
        "IngestYear", "IngestMonth", "IngestDay",
    ]


def test_partitions_count_header_only_files(spark, tmp_path):
    root = _zone(tmp_path)
    write_file(f"{root}/year=2019/month=10/day=04/d.csv", "asset,ts,value,comments\r\n")
    got = {
        (r["day"], r["files"], r["rows"])
        for r in landing_partitions(spark, root, read_landing(spark, root)).collect()
    }
    assert got == {(2, 2, 5), (3, 1, 1), (4, 1, 0)}
    assert landing_file_list(spark, root).count() == 4


def test_write_landing_round_trips_text_and_moves_late_rows(spark, tmp_path):
    events = clean_events(read_landing(spark, _zone(tmp_path)))
    out = str(tmp_path / "out")
    write_landing(events, out, rows_per_file=2)
    back = read_landing(spark, out)
    written = events.where(F.col("EventTs").isNotNull())
    expected = sorted(
        (r["AssetNumber"], r["EventTs"], r["Value"], r["Description"]) for r in written.collect()
    )
    got = sorted((r["AssetNumber"], r["Ts"], r["Value"], r["Description"]) for r in back.collect())
    assert got == expected
    late = back.where(F.col("Ts") == 1569974399).first()
    assert (late["year"], late["month"], late["day"]) == (2019, 10, 1)
    assert back.where(F.col("Ts") == 0).first()["year"] == 1970
    for folder, _, files in os.walk(out):
        for name in files:
            if name.endswith(".csv"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    lines = f.read().splitlines()
                assert lines[0] == "asset,ts,value,comments"
                assert 1 <= len(lines) - 1 <= 2
    assert os.path.isdir(os.path.join(out, "year=2019", "month=10", "day=01"))


def test_only_numbers_written_as_numbers_parse(spark, tmp_path):
    root = str(tmp_path / "ingest-data")
    times = ["+12", "0123", '" 12"', "１２", "1_0", "12L", "-5"]
    values = ["NaN", "Infinity", "1d", "0x1p3", '" 0.5"', ".5", "5.", "-1E-3", "٣", "1,5"]
    lines = [f"t,{t},0.5,t{i}" for i, t in enumerate(times)] + [f"v,1,{v},v{i}" for i, v in enumerate(values)]
    write_file(f"{root}/year=2019/month=10/day=01/x.csv", "asset,ts,value,comments\n" + "\n".join(lines) + "\n")
    rows = {r["Description"]: r for r in read_landing(spark, root).collect()}
    assert [rows[f"t{i}"]["Ts"] for i in range(len(times))] == [12, 123, None, None, None, None, -5]
    got = [rows[f"v{i}"]["Value"] for i in range(len(values) - 1)]
    assert got == [None, None, None, None, None, 0.5, 5.0, -0.001, None]
    assert rows["5"]["Value"] == 1.0  # '1,5' is two fields: value 1, note '5'
