"""Cut a corpus into shards that all match its mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.running import shuffle_position, with_running_total
from tidemark.llm.tables import read_table

SHARDS = 24
SEED = 20_251


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", source: str = "source", seed: int = SEED
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in a shard).

    Rows are shuffled by a seeded hash and ranked within their source. Sorting
    all rows by fractional rank (rank over the source's row count) interleaves
    the sources in proportion, and cutting that order into equal runs gives
    shards whose row counts differ by one at most and whose mixture is that of
    the whole.

    A NULL source is a source of its own. Texts are never looked at, so NULL,
    empty and long ones are placed like any other. Repeated rows each get a
    place; rows equal in key and source may swap places between runs. An empty
    table gives an empty result. Other columns are kept as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("of"), F.col(key).alias("key"))
    one = F.lit(1)
    ranked = with_running_total(
        rows.withColumn("tie", F.monotonically_increasing_id()),
        ["of"],
        shuffle_position(F.col("key"), seed),
        one,
        "rank",
        "of_source",
        [F.col("key"), F.col("tie")],
    )
    fraction = (F.col("rank") - 0.5) / F.col("of_source")
    placed = with_running_total(
        ranked.withColumn("fraction", fraction),
        [],
        F.col("fraction"),
        one,
        "place",
        "rows",
        [F.col("of"), F.col("rank")],
    )
    before = F.col("place") - 1
    shard = F.expr(f"(place - 1) * {shards} div rows")
    first = F.expr(f"(shard * rows + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", before - first)
        .select(
            *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")),
            F.col("shard").cast("int").alias("shard"),
            F.col("slot").cast("long").alias("slot"),
        )
    )


def shard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    utf8 = F.col("text").cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(utf8).alias("text_crc32"),
    )
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
