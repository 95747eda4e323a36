"""The landing zone: hourly reading files under year=/month=/day= folders.

Each file is a headered CSV file of four fields, ``asset,ts,value,comments``.
Fields bind to the declared schema by position, so a file whose header uses
other names, or names padded with spaces, still reads correctly. The three
directory values come from partition discovery and are never recomputed from
the readings' own time (a late reading keeps the directory it landed under).

Files follow RFC 4180: a quoted field doubles its quotes. Spark's CSV default
escape is a backslash, which would cut a note such as ``"say ""hi"", then go"``
short, so the readers set the escape to the quote character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import double_from_text, integer_from_text
from tidemark.functions.time import utc_date, zero_padded_date_parts
from tidemark.schemas import LANDING_HEADER, LANDING_TEXT_SCHEMA

# CSV options shared by the batch and the streaming reader.
_CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options a caller may add to the file stream. Spark ignores a misspelt option
# silently, so anything else is rejected before the stream starts.
STREAM_OPTION_NAMES = frozenset(
    {
        "maxFileAge",
        "latestFirst",
        "fileNameOnly",
        "pathGlobFilter",
        "cleanSource",
        "sourceArchiveDir",
        "encoding",
        "maxCharsPerColumn",
    }
)


def typed_readings(raw: DataFrame, *more: Column) -> DataFrame:
    """Landed fields as text to the declared reading types.

    ``Ts`` becomes a 64-bit integer only when it is an optionally signed
    run of digits ('1569900000.0' and 'n/a' give NULL); ``Value`` a double
    only when it is a decimal number such as 0.25, -999 or 8.5e-7 ('oops',
    'NaN' and '1d' give NULL). One projection; a bad field nulls only itself.
    ``more`` columns follow the seven declared ones.
    """
    return raw.select(
        F.col("AssetNumber"),
        integer_from_text("Ts").alias("Ts"),
        double_from_text("Value").alias("Value"),
        F.col("Description"),
        F.col("year"),
        F.col("month"),
        F.col("day"),
        *more,
    )


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed reading file under ``root`` as one row per data line.

    Header lines are skipped and fields bind by position to a declared
    schema; nothing is inferred. A field that does not parse (``'n/a'`` as
    a time, ``'oops'`` as a value) becomes NULL while the row stays. Empty
    and quoted-empty fields read as NULL. The scan is splittable, so large
    files are read in parallel.
    """
    return typed_readings(spark.read.schema(LANDING_TEXT_SCHEMA).options(**_CSV_READ_OPTIONS).csv(root))


def read_landing_stream(
    spark: SparkSession,
    root: str,
    *,
    max_files_per_trigger: int = 100,
    include_existing_files: bool = True,
    with_landed_at: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The landing zone as an unbounded stream of rows from newly seen files.

    Files already present are backfilled first, then later files are picked
    up in order of arrival; each file is read once and all of its lines land
    in the same micro-batch. ``max_files_per_trigger`` caps the files each
    micro-batch admits. A file counts as new whatever its modification time, so the
    stream remembers every file it has seen; archiving processed files keeps
    the landing zone, and with it each listing, small. ``with_landed_at``
    adds the column ``landed_at``, the time of the row's file.
    """
    extra = dict(options or {})
    unknown = sorted(set(extra) - STREAM_OPTION_NAMES)
    if unknown:
        raise ValueError(f"unknown landing stream options: {', '.join(unknown)}")
    if max_files_per_trigger is None or int(max_files_per_trigger) < 1:
        raise ValueError("max_files_per_trigger must be a positive integer")
    if not include_existing_files:
        raise ValueError("the file stream always includes files already present")
    reader = (
        spark.readStream.schema(LANDING_TEXT_SCHEMA)
        .options(**_CSV_READ_OPTIONS)
        .option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
        # A file that keeps an old modification time is still new to the stream.
        .option("maxFileAge", "36500d")
    )
    for key, value in extra.items():
        reader = reader.option(key, str(value))
    landed_at = [F.col("_metadata.file_modification_time").alias("landed_at")] if with_landed_at else []
    return typed_readings(reader.csv(root), *landed_at)


def landing_file_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file with its directory values, without reading it.

    The binary-file source lists files and discovers the year/month/day
    partitions; the ``content`` column is never selected, so no file body is
    read. Header-only files appear here although they yield no reading rows.
    """
    return (
        spark.read.format("binaryFile")
        .load(root)
        .select("path", "length", "year", "month", "day")
    )


def write_landing(
    df: DataFrame,
    path: str,
    *,
    rows_per_file: int = 3600,
    asset: str = "AssetNumber",
    seconds: str = "EventTs",
    value: str = "Value",
    comments: str = "Description",
    event_time: str = "EventDate",
) -> None:
    """Write readings as headered CSV files under their own UTC event date.

    Rows land under ``year=YYYY/month=MM/day=DD`` (zero padded) of the UTC
    date of ``event_time``, at most ``rows_per_file`` rows a file, with the
    header ``asset,ts,value,comments``. Rows without an event time have no
    date folder and are not written. Text is written so that it reads back
    exactly: edge spaces are kept and quotes are doubled.

    A rebalance on the date columns lets adaptive execution split a hot day
    across several writer tasks and merge quiet days, instead of one task
    per day.
    """
    year, month, day = zero_padded_date_parts(utc_date(F.col(event_time)))
    out = (
        df.where(F.col(event_time).isNotNull())
        .select(
            F.col(asset).alias(LANDING_HEADER[0]),
            F.col(seconds).alias(LANDING_HEADER[1]),
            F.col(value).alias(LANDING_HEADER[2]),
            F.col(comments).alias(LANDING_HEADER[3]),
            year.alias("year"),
            month.alias("month"),
            day.alias("day"),
        )
        .hint("rebalance", "year", "month", "day")
    )
    (
        out.write.mode("errorifexists")
        .partitionBy("year", "month", "day")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", int(rows_per_file))
        .csv(path)
    )
