"""A per-user sandbox: clone the events table, delete an asset, check the source."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.functions.ids import safe_identifier
from tidemark.tables.catalog import (
    CLONE_LOCATION_PROPERTY,
    delete_from_clone,
    drop_database,
    drop_table,
    ensure_database,
    qualified_table_name,
    quote_identifier,
    read_table,
    register_clone,
    table_properties,
)
from tidemark.tables.clones import asset_equals, delete_where, pick_delete_key, shallow_clone

log = logging.getLogger(__name__)

SANDBOX_SCHEMA = (
    "namespace string, asset string, rows_before bigint, rows_after bigint, "
    "removed bigint, source_matching bigint"
)

#: Rows of a table and of its clone for each asset, both read by name.
ASSET_COUNTS_SQL = """
SELECT AssetNumber, sum(in_source) AS source_rows, sum(in_clone) AS clone_rows
FROM (
  SELECT AssetNumber, count(*) AS in_source, 0L AS in_clone FROM {source} GROUP BY AssetNumber
  UNION ALL
  SELECT AssetNumber, 0L AS in_source, count(*) AS in_clone FROM {clone} GROUP BY AssetNumber
)
GROUP BY AssetNumber
"""


def session_user(spark: SparkSession) -> str:
    return spark.sql("SELECT current_user() AS user").first()["user"]


def namespace_of(spark: SparkSession, user: str) -> str:
    """The sandbox namespace of a login, computed by the same column rule."""
    return spark.range(1).select(safe_identifier(F.lit(user)).alias("ns")).first()["ns"]


@contextmanager
def open_sandbox(
    spark: SparkSession, source: DataFrame, users_root: str, user: str | None = None, table: str = "events"
) -> Iterator[str]:
    """The name of a clone of ``source`` in a login's namespace, for a ``with`` block.

    The namespace is created if absent; in it a shallow clone of ``source`` is
    registered if absent, at a location under ``users_root`` named for the
    namespace (a clone left by an earlier run is used as it is). At the end
    the clone's name is dropped, its folder is removed when this run made it,
    and the namespace goes unless it holds other tables. A table of that name
    that is no clone is left alone, and the call fails.
    """
    namespace = namespace_of(spark, user if user is not None else session_user(spark))
    name = f"{namespace}.{table}"
    ensure_database(spark, namespace, f"{users_root}/{namespace}.db")
    created, own = None, False
    try:
        if spark.catalog.tableExists(name):
            # A sandbox left by an earlier run is reused, as it exists.
            if CLONE_LOCATION_PROPERTY not in table_properties(spark, name):
                raise ValueError(f"{name} exists and is not a sandbox clone")
            own = True
        else:
            created = f"{users_root}/{namespace}/sandbox-{uuid.uuid4().hex[:12]}"
            shallow_clone(spark, source, created)
            register_clone(spark, name, created)
            own = True
        yield name
    finally:
        if own:
            drop_table(spark, name)
        if created is not None:
            storage.remove_own_dir(spark, created)
        if all(t.isTemporary for t in spark.catalog.listTables(quote_identifier(namespace))):
            drop_database(spark, namespace)


def sandbox_clone_delete(
    spark: SparkSession,
    source: DataFrame,
    users_root: str,
    user: str | None = None,
    table: str = "events",
    asset: str | None = None,
) -> DataFrame:
    """Run the sandbox routine for one login and report the counts.

    One asset (by default the least id) is deleted from the login's clone only
    (see ``open_sandbox``); the clone is counted before and after, and the
    source's rows for the asset are counted afterwards to show it is intact.
    """
    rows = []
    with open_sandbox(spark, source, users_root, user, table) as name:
        namespace = name.removesuffix(f".{table}")
        clone = read_table(spark, name)
        key = asset if asset is not None else pick_delete_key(clone)
        if key is not None:
            rows_before = clone.count()
            delete_where(spark, table_properties(spark, name)[CLONE_LOCATION_PROPERTY], asset_equals(key))
            rows_after = read_table(spark, name).count()
            source_matching = source.where(asset_equals(key)).count()
            rows.append((namespace, key, rows_before, rows_after, rows_before - rows_after, source_matching))
            log.info("sandbox %s: removed %d rows of asset %r", namespace, rows_before - rows_after, key)
    return spark.createDataFrame(rows, SANDBOX_SCHEMA)


def asset_counts(spark: SparkSession, source_name: str, clone_name: str) -> DataFrame:
    """Rows of a table and of its clone for each asset id, NULL as one id."""
    return spark.sql(
        ASSET_COUNTS_SQL.format(source=qualified_table_name(source_name), clone=qualified_table_name(clone_name))
    )


def sandbox_asset_counts(
    spark: SparkSession,
    source_name: str,
    source: DataFrame,
    users_root: str,
    report: str,
    user: str | None = None,
    asset: str | None = None,
) -> DataFrame:
    """What deleting an asset from a login's clone changes, asset by asset.

    ``source`` holds the rows of the table ``source_name``. The counts come from
    one SQL statement over the two names and are written to the folder
    ``report``, as the clone is gone afterwards.
    """
    with open_sandbox(spark, source, users_root, user) as name:
        key = asset if asset is not None else pick_delete_key(read_table(spark, name))
        if key is not None:
            delete_from_clone(spark, name, asset_equals(key))
        counts = asset_counts(spark, source_name, name)
        counts.write.parquet(report)
    return spark.read.schema(counts.schema).parquet(report)
