"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keep


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one link only, to a ``b`` that is no ``a`` itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    ids = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return ids.agg(F.count(F.when((F.col("up") > 0) & (F.col("links") > 1), 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach, as (id, component).

    ``links`` has the columns ``a`` and ``b``. In each round every id hands its
    larger neighbours, then its smaller ones, over to its least neighbour, so
    long chains fold up in a few rounds. The rounds end as soon as every id is
    linked with nothing but the least one. Only aggregates and joins are used: the
    neighbours of an id never have to meet in one task.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = keep(ordered.distinct(), "links")
    while not _are_stars(state):
        both = state.union(state.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        least = least.select("of", F.least("of", "least").alias("least"))
        large = both.join(least, F.col("a") == F.col("of")).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        small = (
            large.join(least, F.col("a") == F.col("of"))
            .filter("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        state = keep(small.union(least).distinct(), "links")
    return state.select(F.col("a").alias("id"), F.col("b").alias("component"))
