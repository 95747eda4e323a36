"""Personal sandbox namespaces of workspace logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ids import safe_identifier
from tidemark.tables.catalog import ensure_database

# Namespace of every login, as DuckDB SQL over the workspace_users table.
LOGIN_NAMESPACES_SQL = """
SELECT user_name,
       regexp_replace(user_name, '[^A-Za-z0-9]+', '_', 'g') AS namespace
FROM workspace_users
"""

# Distinct namespaces (lower case, as the catalog compares them) and how many
# logins map to each, as DuckDB SQL over the workspace_users table.
NAMESPACE_LOGINS_SQL = """
SELECT lower(regexp_replace(user_name, '[^A-Za-z0-9]+', '_', 'g')) AS namespace,
       count(*) AS logins
FROM workspace_users
GROUP BY 1
"""


def read_workspace_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/workspace_users.parquet")


def login_namespaces(users: DataFrame) -> DataFrame:
    """Each login with the name of its personal namespace."""
    return users.select("user_name", safe_identifier("user_name").alias("namespace"))


def namespace_logins(users: DataFrame) -> DataFrame:
    """Distinct namespaces, in lower case, with the number of logins mapping to each."""
    return (
        login_namespaces(users)
        .groupBy(F.lower("namespace").alias("namespace"))
        .agg(F.count(F.lit(1)).alias("logins"))
    )


def ensure_user_namespaces(spark: SparkSession, users: DataFrame, location_root: str | None = None) -> DataFrame:
    """Create the namespace of every login if absent; report logins per namespace.

    Catalog DDL runs on the driver, one statement per distinct namespace; the
    list is one short name per login. An existing namespace, with its
    tables, is left as it is, so a second run changes nothing. An empty login
    is reported but gets none, as the catalog has no empty name.
    """
    report = namespace_logins(users)
    for row in report.select("namespace").where("namespace <> ''").collect():
        location = f"{location_root}/{row['namespace']}.db" if location_root else None
        ensure_database(spark, row["namespace"], location)
    return report


def safe_identifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The namespace name of every workspace login in ``tables_dir``."""
    return login_namespaces(read_workspace_users(spark, tables_dir))


def ensure_user_namespaces_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create every login's namespace under the shared work folder and report them."""
    from tidemark.storage import work_root

    return ensure_user_namespaces(spark, read_workspace_users(spark, tables_dir), f"{work_root(spark)}/namespaces")
