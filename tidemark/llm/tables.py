"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import atexit
import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.storage import PARQUET_CODEC, new_work_dir, remove_own_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no earlier work. The folder is removed when the program
    ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", PARQUET_CODEC).parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def hint_if_small(df: DataFrame, rows: int = 1_000_000, lists: str | None = None) -> DataFrame:
    """A kept table of short rows, marked for broadcast if it has at most ``rows`` rows.

    If the rows hold a list in the column ``lists``, its entries are counted instead.
    """
    size = F.count("*") if lists is None else F.coalesce(F.sum(F.size(lists)), F.lit(0))
    return F.broadcast(df) if df.agg(size).first()[0] <= rows else df


def _remove(spark: SparkSession, path: str) -> None:
    # The session may have ended already; its folder is then left in place.
    with contextlib.suppress(Exception):
        remove_own_dir(spark, path)
