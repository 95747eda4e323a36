"""Command-line jobs, for ``spark-submit tidemark/cli.py <job> ...``.

Each job takes its locations as arguments and uses the session that
``spark-submit`` configures. Reports are written as Parquet to ``--output``
when given, otherwise their first rows are shown.

Jobs:

* ``ingest``     stream the landing zone into the events table;
* ``daily``      mean reading per asset per UTC day;
* ``hourly``     mean reading per UTC hour of one asset (by numeric id);
* ``quality``    one of the data-quality reports;
* ``clone``      shallow or deep clone of a table into a location;
* ``delete``     delete one asset's rows from a clone;
* ``files``      committed data files of a table or clone location;
* ``sandbox``    the per-user clone, delete and check routine;
* ``namespaces`` create the namespace of every workspace login;
* ``land``       write readings of a table as landed CSV files.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tidemark import operators, storage
from tidemark.plans import ensure_user_namespaces, sandbox_clone_delete
from tidemark.sources import write_landing
from tidemark.streaming import (
    DEFAULT_MAX_FILES_PER_TRIGGER,
    DEFAULT_QUERY_NAME,
    DEFAULT_TABLE,
    DEFAULT_TRIGGER,
    await_drained,
    start_ingest,
)
from tidemark.tables import (
    asset_equals,
    deep_clone,
    delete_where,
    read_clone,
    read_table,
    shallow_clone,
    table_files,
)

QUALITY_REPORTS = {
    "directory_date_mismatch": operators.directory_date_mismatch,
    "repeated_readings": operators.repeated_readings,
    "null_field_report": operators.null_field_report,
    "asset_daily_extremes": operators.asset_daily_extremes,
    "late_reading_lag": operators.late_reading_lag,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description="Asset reading jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("ingest", help="stream landed files into the events table")
    p.add_argument("--landing", required=True, help="landing root holding year=/month=/day= folders")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder of this stream")
    p.add_argument("--table", default=DEFAULT_TABLE)
    p.add_argument("--location", help="table location, when the table does not exist yet")
    p.add_argument("--query-name", default=DEFAULT_QUERY_NAME)
    p.add_argument("--trigger", default=DEFAULT_TRIGGER, help="processing-time trigger interval")
    p.add_argument("--max-files", type=int, default=DEFAULT_MAX_FILES_PER_TRIGGER)
    p.add_argument("--available-now", action="store_true", help="backfill what is present, then stop")
    p.add_argument("--unclustered", action="store_true", help="write files as the scan splits them, not by asset")
    p.add_argument("--archive-dir", help="move processed landing files here (needs write access)")
    p.add_argument("--timeout", type=float, default=None, help="seconds to run before stopping")

    for name, text in [("daily", "mean per asset per UTC day"), ("hourly", "hourly mean of one asset")]:
        p = jobs.add_parser(name, help=text)
        p.add_argument("--table", default=DEFAULT_TABLE)
        p.add_argument("--output")
        if name == "hourly":
            p.add_argument("--asset", type=int, required=True)

    p = jobs.add_parser("quality", help="a data-quality report")
    p.add_argument("report", choices=sorted(QUALITY_REPORTS))
    p.add_argument("--table", default=DEFAULT_TABLE)
    p.add_argument("--output")

    p = jobs.add_parser("clone", help="clone a table into a location")
    p.add_argument("--table", default=DEFAULT_TABLE)
    p.add_argument("--location", required=True)
    p.add_argument("--deep", action="store_true")

    p = jobs.add_parser("delete", help="delete one asset from a clone")
    p.add_argument("--clone", required=True, help="clone location")
    p.add_argument("--asset", required=True, help="asset id, compared as exact text")

    p = jobs.add_parser("files", help="committed data files of a table or clone location")
    p.add_argument("--location", required=True)

    p = jobs.add_parser("sandbox", help="per-user clone, delete and check")
    p.add_argument("--table", default=DEFAULT_TABLE)
    p.add_argument("--user", help="login; default the session user")
    p.add_argument("--users-root", help="folder for sandboxes; default under spark.checkpoint.dir")

    p = jobs.add_parser("namespaces", help="create every workspace login's namespace")
    p.add_argument("--users", required=True, help="Parquet table of workspace logins (user_name)")
    p.add_argument("--location-root", help="folder for the namespaces")

    p = jobs.add_parser("land", help="write readings of a table as landed CSV files")
    p.add_argument("--table", default=DEFAULT_TABLE)
    p.add_argument("--output", required=True)
    p.add_argument("--rows-per-file", type=int, default=3600)
    return parser


def _emit(df: DataFrame, output: str | None) -> DataFrame:
    if output:
        df.write.mode("errorifexists").parquet(output)
    else:
        df.show(20, truncate=False)
    return df


def run(argv: list[str], spark: SparkSession | None = None):
    """Run one job; returns its result (a DataFrame, or the stream)."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    if args.job == "ingest":
        archive = {"cleanSource": "archive", "sourceArchiveDir": args.archive_dir} if args.archive_dir else None
        query = start_ingest(
            spark, args.landing, args.checkpoint, table=args.table, location=args.location,
            query_name=args.query_name, trigger_interval=args.trigger,
            available_now=args.available_now, max_files_per_trigger=args.max_files,
            cluster_by_asset=not args.unclustered, source_options=archive,
        )
        if args.available_now:
            await_drained(query, args.timeout)
        elif args.timeout:
            query.awaitTermination(args.timeout)
            query.stop()
        else:
            query.awaitTermination()
        return query
    if args.job == "daily":
        return _emit(operators.daily_average(read_table(spark, args.table)), args.output)
    if args.job == "hourly":
        return _emit(operators.hourly_average(read_table(spark, args.table), args.asset), args.output)
    if args.job == "quality":
        return _emit(QUALITY_REPORTS[args.report](read_table(spark, args.table)), args.output)
    if args.job == "clone":
        make = deep_clone if args.deep else shallow_clone
        return make(spark, read_table(spark, args.table), args.location)
    if args.job == "delete":
        before = read_clone(spark, args.clone).count()
        after = delete_where(spark, args.clone, asset_equals(args.asset))
        print(f"removed {before - after.count()} rows")
        return after
    if args.job == "files":
        return _emit(table_files(spark, args.location), None)
    if args.job == "sandbox":
        root = args.users_root or f"{storage.work_root(spark)}/users"
        return _emit(sandbox_clone_delete(spark, read_table(spark, args.table), root, user=args.user), None)
    if args.job == "namespaces":
        users = spark.read.parquet(args.users)
        return _emit(ensure_user_namespaces(spark, users, args.location_root), None)
    if args.job == "land":
        write_landing(read_table(spark, args.table), args.output, rows_per_file=args.rows_per_file)
        return None
    raise ValueError(args.job)


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
