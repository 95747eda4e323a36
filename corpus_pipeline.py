"""From raw documents to training shards, one operator after another.

Every stage works on all rows that the one before kept, and its result is
written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import remove_contaminated
from tidemark.llm.language import UNKNOWN, fit_languages, identify_language
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import keep_one_of_each
from tidemark.llm.sharding import shard_documents
from tidemark.llm.tables import keep, read_table


def label_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts in no language go."""
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    found = identify_language(docs, model).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mix_sources(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every row its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("language", label_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mixture", mix_to_weights),
    ("shards", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
