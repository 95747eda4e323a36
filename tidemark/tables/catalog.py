"""Namespaces and tables in the session catalog.

Names are always quoted as identifiers and locations escaped as literals;
user input is never spliced into SQL text unquoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.schemas import events_ddl

# Table property that marks a catalog table as a clone kept at a location.
CLONE_LOCATION_PROPERTY = "tidemark.clone.location"

# SQL for the spelling that a clone's list has for a path, and for a path without URI escapes.
_LISTED_PATH = "regexp_replace({}, '^file:///', 'file:/')"
_DECODED = "url_decode(replace({}, '+', '%2B'))"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_table_name(name: str) -> tuple[str | None, str]:
    """'db.table' to ('db', 'table'); a bare name has no database."""
    if "." in name:
        db, table = name.split(".", 1)
        return db, table
    return None, name


def qualified_table_name(name: str) -> str:
    db, table = split_table_name(name)
    return f"{quote_identifier(db)}.{quote_identifier(table)}" if db else quote_identifier(table)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it does not exist; an existing one is left as it is."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}"
    if location:
        sql += f" LOCATION {quote_literal(location)}"
    spark.sql(sql)


def ensure_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns_ddl: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create an unpartitioned external Parquet table at a location if absent.

    The table is not partitioned: readers filter by asset or by time, and
    neither is a good directory key for an append-only stream.
    """
    sql = (
        f"CREATE TABLE IF NOT EXISTS {qualified_table_name(name)} ({columns_ddl or events_ddl()}) "
        f"USING parquet LOCATION {quote_literal(location)}"
    )
    if properties:
        props = ", ".join(f"{quote_literal(k)} = {quote_literal(v)}" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    spark.sql(sql)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified_table_name(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_table_name(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def register_clone(spark: SparkSession, name: str, location: str) -> None:
    """Name the clone kept at ``location`` in the catalog, if the name is free.

    SQL then reads the clone by that name. Delete by name with
    ``delete_from_clone``, so that SQL goes on showing the current rows.
    """
    if not spark.catalog.tableExists(qualified_table_name(name)):
        _show_clone(spark, name, location)


def delete_from_clone(spark: SparkSession, name: str, predicate: Column) -> DataFrame:
    """Delete the matching rows of a clone registered under a name."""
    from tidemark.tables.clones import delete_where

    location = table_properties(spark, name)[CLONE_LOCATION_PROPERTY]
    rows = delete_where(spark, location, predicate)
    _show_clone(spark, name, location)
    return rows


def _show_clone(spark: SparkSession, name: str, location: str) -> None:
    """Make ``name`` a view of exactly the clone's current files.

    The view scans each folder that holds such files once and keeps the rows of
    the files in the clone's stored list, so its text and plan don't grow with the
    number of files. Files that came to a folder later are scanned too, and left
    out. A listed file that is gone makes the view fail.
    """
    from tidemark.tables.clones import clone_files, clone_schema, current_manifest

    fields = clone_schema(spark, location).fields
    columns = ", ".join(quote_identifier(f.name) for f in fields)
    folders = sorted({path.rpartition("/")[0] for path in clone_files(spark, location)})
    if folders:
        listed = f"SELECT path FROM parquet.{quote_identifier(current_manifest(spark, location))}"
        present = " UNION ALL ".join(f"SELECT path FROM binaryFile.{quote_identifier(f)}" for f in folders)
        whole = (
            "(SELECT if(count(*) = 0, true, raise_error(concat('files of the clone are missing, such as ', min(path)))) "
            f"FROM ({listed}) WHERE path NOT IN (SELECT {_LISTED_PATH.format('path')} FROM ({present})))"
        )
        rows = " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{quote_identifier(f)} "
            f"WHERE {_LISTED_PATH.format(_DECODED.format('_metadata.file_path'))} IN ({listed}) AND {whole}"
            for f in folders
        )
    else:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}" for f in fields)
        rows = f"SELECT {empty} WHERE false"
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_table_name(name)} "
        f"TBLPROPERTIES ({quote_literal(CLONE_LOCATION_PROPERTY)} = {quote_literal(location)}) AS {rows}"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table or of a clone registered under a name."""
    from tidemark.tables.clones import read_clone

    clone_location = table_properties(spark, name).get(CLONE_LOCATION_PROPERTY)
    if clone_location:
        return read_clone(spark, clone_location)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table or a clone's name if present. Files of an external table stay where they are."""
    quoted = qualified_table_name(name)
    is_view = spark.catalog.tableExists(quoted) and spark.catalog.getTable(quoted).tableType == "VIEW"
    spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {quoted}")


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a namespace if present; a namespace that still holds tables refuses."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote_identifier(name)}")
