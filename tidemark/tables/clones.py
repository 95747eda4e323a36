"""Shallow and deep clones of a Parquet table, and deletes inside a clone.

A clone lives at a location of its own:

* ``_schema/``  an empty Parquet dataset holding the column types, so an
  empty clone still reads with its columns;
* ``_manifest/v<n>/``  version n: a Parquet dataset with one row per data
  file of the clone (``path``). A version counts once Spark's job commit has
  written its ``_SUCCESS`` marker; readers use the newest such version;
* ``_data-<id>/``  files the clone wrote itself: a deep clone's copy, or the
  surviving rows of files rewritten by a delete.

A shallow clone's first version lists the source's committed files and
copies no data, so later appends to the source stay invisible to it, and a
lost source file makes reading it fail rather than skip rows. A delete
finds the files holding a match, writes their surviving rows to a new
``_data-<id>`` folder, and then commits a new version that swaps those files
for the rewritten ones. A delete that fails part way commits nothing and the
clone reads as before. The source's files are never written.

Folder names start with an underscore so that Spark's file listing skips
them. One writer per clone at a time is assumed.

Only file paths reach the driver, never rows: the list of a clone's files is
the same metadata a file scan of the table would list.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import storage
from tidemark.operators.select import pick_asset

log = logging.getLogger(__name__)

SCHEMA_DIR = "_schema"
MANIFEST_DIR = "_manifest"
DATA_DIR_PREFIX = "_data-"
COMPACT_FILE_BYTES = 256 * 1024 * 1024
_MANIFEST_SCHEMA = T.StructType([T.StructField("path", T.StringType(), False)])
FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("bytes", T.LongType(), True),
        T.StructField("modified", T.TimestampType(), True),
    ]
)


def _version_dir(location: str, version: int) -> str:
    return f"{location}/{MANIFEST_DIR}/v{version:020d}"


def _written_versions(spark: SparkSession, location: str) -> list[int]:
    names = storage.list_dir(spark, f"{location}/{MANIFEST_DIR}")
    return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())


def committed_versions(spark: SparkSession, location: str) -> list[int]:
    """Versions of the clone's file list whose write committed, ascending."""
    return [
        v for v in _written_versions(spark, location)
        if storage.exists(spark, f"{_version_dir(location, v)}/_SUCCESS")
    ]


def _next_version(spark: SparkSession, location: str) -> int:
    # Skip folders left by writes that failed before committing.
    written = _written_versions(spark, location)
    return written[-1] + 1 if written else 0


def clone_exists(spark: SparkSession, location: str) -> bool:
    return bool(committed_versions(spark, location))


def _current_version(spark: SparkSession, location: str) -> int:
    versions = committed_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"no clone at {location}")
    return versions[-1]


def _manifest_paths(spark: SparkSession, location: str, version: int) -> list[str]:
    rows = spark.read.schema(_MANIFEST_SCHEMA).parquet(_version_dir(location, version)).collect()
    return sorted(r["path"] for r in rows)


def clone_schema(spark: SparkSession, location: str) -> T.StructType:
    return spark.read.parquet(f"{location}/{SCHEMA_DIR}").schema


def clone_files(spark: SparkSession, location: str) -> list[str]:
    """The data files of the clone's current version."""
    return _manifest_paths(spark, location, _current_version(spark, location))


def current_manifest(spark: SparkSession, location: str) -> str:
    """The folder of the table that lists the data files of the clone's current version."""
    return _version_dir(location, _current_version(spark, location))


def read_clone(spark: SparkSession, location: str) -> DataFrame:
    """The clone's rows, read from exactly the files of its current version.

    Reading fails when one of those files is missing; it never skips rows.
    """
    schema = clone_schema(spark, location)
    paths = clone_files(spark, location)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _commit_version(spark: SparkSession, location: str, version: int, paths: list[str]) -> None:
    rows = [(p,) for p in sorted(set(paths))]
    log.info("clone %s: committing version %d with %d files", location, version, len(rows))
    # One small file per version: the list is metadata of the table's files.
    (
        spark.createDataFrame(rows, _MANIFEST_SCHEMA)
        .coalesce(1)
        .write.mode("errorifexists")
        .parquet(_version_dir(location, version))
    )


def _written_files(spark: SparkSession, folder: str, schema: T.StructType) -> list[str]:
    return [storage.listed_path(p) for p in spark.read.schema(schema).parquet(folder).inputFiles()]


def _init_clone(spark: SparkSession, location: str, schema: T.StructType, paths: list[str]) -> None:
    schema_dir = f"{location}/{SCHEMA_DIR}"
    if not storage.exists(spark, f"{schema_dir}/_SUCCESS"):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(schema_dir)
    _commit_version(spark, location, _next_version(spark, location), paths)


def _is_plain_scan(source: DataFrame) -> bool:
    """Whether ``source`` reads files and changes nothing, neither rows nor columns."""
    plan = source._jdf.queryExecution().analyzed()
    while plan.nodeName() == "SubqueryAlias":  # the name of a table
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


def shallow_clone(spark: SparkSession, source: DataFrame, location: str) -> DataFrame:
    """Clone a table by recording its committed files; copies no data.

    ``source`` is the table as it is, such as ``spark.table``: its input files
    honour a streaming sink's commit log, so files of an unfinished micro-batch
    are not recorded. Since the clone reads the same files, a source that selects
    rows or changes, renames, drops or adds columns is refused. When a clone
    already exists at ``location`` it is returned unchanged, not refreshed.
    """
    if not clone_exists(spark, location):
        if not _is_plain_scan(source):
            raise ValueError("a shallow clone needs a whole table as its source, not a selection or a change of its rows")
        paths = [storage.listed_path(p) for p in source.inputFiles()]
        _init_clone(spark, location, source.schema, paths)
    return read_clone(spark, location)


def deep_clone(
    spark: SparkSession, source: DataFrame, location: str, sort_within: tuple[str, ...] = ()
) -> DataFrame:
    """Clone a table by copying all of its rows into the clone's location.

    The copy is an ordinary parallel Parquet write, so the clone keeps its
    rows when the source's files are later deleted or rewritten. Small
    source files are packed into larger scan splits, so the copy also has
    fewer, larger files. ``sort_within`` sorts each written file (a local
    sort, no shuffle) so its row-group statistics let lookups on those
    columns skip data. An existing clone at ``location`` is returned
    unchanged.
    """
    if not clone_exists(spark, location):
        data_dir = f"{location}/{DATA_DIR_PREFIX}{uuid.uuid4().hex}"
        rows = source.sortWithinPartitions(*sort_within) if sort_within else source
        rows.write.mode("errorifexists").option("compression", storage.PARQUET_CODEC).parquet(data_dir)
        _init_clone(spark, location, source.schema, _written_files(spark, data_dir, source.schema))
    return read_clone(spark, location)


def compact_table(
    spark: SparkSession, source: DataFrame, location: str, target_bytes: int = COMPACT_FILE_BYTES
) -> DataFrame:
    """Copy a table into fewer files of about ``target_bytes`` at a new location.

    ``source`` is a whole table, such as one that a stream fills with many
    small files. It is left as it is, so running readers, shallow clones and
    the stream itself go on with it. The copy is a deep clone: it counts once
    all of it is written, and later appends to the source are not in it. Rows
    move without a shuffle, and each task writes one file.
    """
    paths = [storage.listed_path(p) for p in source.inputFiles()]
    if not paths:
        return deep_clone(spark, source, location)
    sizes = spark.read.format("binaryFile").load(paths).select("length")
    total = sizes.agg(F.sum("length")).first()[0]
    least_two = sum(r["length"] for r in sizes.orderBy("length").limit(2).collect())
    most = len(paths) - 1 if len(paths) > 1 and least_two < target_bytes else len(paths)
    return deep_clone(spark, source.coalesce(min(most, -(-total // target_bytes))), location)


def _matches(predicate: Column) -> Column:
    # A row whose predicate is NULL (a NULL asset id) does not match and stays.
    return F.coalesce(predicate, F.lit(False))


def delete_where(spark: SparkSession, location: str, predicate: Column) -> DataFrame:
    """Delete the clone's rows matching ``predicate``; all or nothing.

    Only files that hold a match are rewritten, into the clone's own
    location; the files it shares with its source are left alone. A
    predicate with no match changes nothing, and a second identical delete
    is a no-op. Returns the clone's rows after the delete.
    """
    version = _current_version(spark, location)
    paths = _manifest_paths(spark, location, version)
    if not paths:
        return read_clone(spark, location)
    schema = clone_schema(spark, location)
    current = spark.read.schema(schema).parquet(*paths)
    # A plain WHERE already drops rows whose predicate is NULL, and in this
    # form an equality reaches the Parquet scan, whose statistics skip files.
    hit_rows = (
        current.where(predicate)
        .select(F.col("_metadata.file_path").alias("path"))
        .distinct()
        .collect()
    )
    hits = {storage.listed_path(r["path"]) for r in hit_rows}
    log.info("clone %s: %d of %d files hold rows to delete", location, len(hits), len(paths))
    if not hits:
        return read_clone(spark, location)
    data_dir = f"{location}/{DATA_DIR_PREFIX}{uuid.uuid4().hex}"
    survivors = spark.read.schema(schema).parquet(*sorted(hits)).where(~_matches(predicate))
    survivors.write.mode("errorifexists").option("compression", storage.PARQUET_CODEC).parquet(data_dir)
    kept = [p for p in paths if p not in hits]
    _commit_version(spark, location, _next_version(spark, location), kept + _written_files(spark, data_dir, schema))
    return read_clone(spark, location)


def asset_equals(key: str, asset: str = "AssetNumber") -> Column:
    """Exact text equality of the asset id, with the key bound as a literal."""
    return F.col(asset) == F.lit(key)


def pick_delete_key(clone: DataFrame) -> str | None:
    """The asset a sandbox delete removes by default: the least id."""
    row = pick_asset(clone).first()
    return None if row is None else row["asset"]


def delete_report(spark: SparkSession, rows_before: int, rows_after: int) -> DataFrame:
    """One row: counts before and after a delete, and their difference."""
    schema = "rows_before bigint, rows_after bigint, removed bigint"
    return spark.createDataFrame([(rows_before, rows_after, rows_before - rows_after)], schema)


def isolation_report(source: DataFrame, clone: DataFrame, predicate: Column) -> DataFrame:
    """Per side, the rows matching ``predicate`` and all rows.

    After a delete in the clone, the clone's matching count is 0 while the
    source keeps its own counts.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count_if(_matches(predicate)).alias("matching"),
            F.count(F.lit(1)).alias("total"),
        ).select(F.lit(name).alias("side"), "matching", "total")

    return side(source, "source").unionByName(side(clone, "clone"))


def _table_input_files(spark: SparkSession, location: str) -> list[str]:
    try:
        return [storage.listed_path(p) for p in spark.read.parquet(location).inputFiles()]
    except AnalysisException as error:
        # A table whose committed batches wrote no data file has no schema
        # to infer from its files; it lists no files.
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return []
        raise


def table_files(spark: SparkSession, location: str) -> DataFrame:
    """The committed data files stored under a table or clone location.

    ``path`` is absolute: a plain path for local files, a URI elsewhere. For
    a clone these are the files of its current version that live under
    its own location (a fresh shallow clone has none). For a table written by
    a streaming sink, the sink's commit log decides, so files of failed
    batches are left out. Sizes and times come from a metadata-only listing.
    """
    base = storage.normalize_uri(storage.qualify(spark, location))
    if clone_exists(spark, location):
        paths = [p for p in clone_files(spark, location) if p.startswith(base + "/")]
    elif storage.exists(spark, location):
        paths = _table_input_files(spark, location)
    else:
        paths = []
    if not paths:
        return spark.createDataFrame([], FILES_SCHEMA)
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .select(
            # Local files as plain absolute paths; other file systems keep their URI.
            F.regexp_replace("path", "^file:(//)?", "").alias("path"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified"),
        )
    )
