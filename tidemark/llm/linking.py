"""Join the members of groups of any size by links that are found block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import hint_if_small, keep


def spanning_forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each connected group, one fewer than members."""
    left, ends = np.ones(len(linked), bool), [(np.zeros(0, np.int64),) * 2]
    for root in range(len(linked)):
        front = np.array([root])
        if not left[root]:
            continue
        left[root] = False
        while len(front):
            new = np.flatnonzero(left & linked[front].any(axis=0))
            ends.append((front[linked[np.ix_(front, new)].argmax(axis=0)], new))
            left[new] = False
            front = new
    return np.concatenate([e[0] for e in ends]), np.concatenate([e[1] for e in ends])


def group_linked(
    members: DataFrame,
    group: str,
    compare: Callable[[DataFrame], DataFrame],
    capacity: int,
    weight: Column | None = None,
) -> DataFrame:
    """Join (id, ``group``) rows by the links that ``compare`` finds inside groups: (id, component).

    ``compare`` gets cells (id, ``group``, low, high) and returns links (a, b).
    A group is cut into blocks with members of about ``capacity`` in total
    ``weight`` (1 each by default), so a cell of two blocks fits into a task
    however large the group or its members are. Each block holds the group's
    first member too, so copies of it join in one linear pass. Only members that
    this leaves apart from the first one meet all the others of their group.
    """
    members = members.withColumn("weight", F.lit(1) if weight is None else weight)
    blocks = F.ceil(F.sum("weight") / capacity)
    sizes = members.groupBy(group).agg(F.count("*").alias("members"), blocks.alias("blocks"), F.min("id").alias("head"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = keep(
        members.join(sizes.filter("members > 1"), group)
        .select(
            "id", group, "weight", "blocks", F.explode(F.when(F.col("id") == F.col("head"), every).otherwise(F.array(own))).alias("low")
        )
        .withColumn("high", F.col("low")),
        "cells",
    )
    found = connected_components(compare(cells.drop("weight", "blocks")))
    cut = cells.filter("blocks > 1").select("id", group, "weight", "blocks").distinct()
    if cut.isEmpty():
        return found
    found = keep(found, "joined")
    parts = cut.join(found.select("id", F.col("component").alias("part")), "id", "left")
    parts = keep(parts.withColumn("part", F.coalesce("part", "id")), "parts")
    main = parts.groupBy(group).agg(F.min_by("part", "id").alias("main"))
    parts = parts.join(main, group).withColumn("apart", F.col("part") != F.col("main"))
    left = parts.filter("apart").groupBy(group).agg(F.ceil(F.sum("weight") / capacity).alias("rows"))
    own_row = F.pmod(F.xxhash64("id"), F.col("rows"))
    rows = F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)
    met = F.transform(rows, lambda row: F.struct(row.alias("low"), own.alias("high")))
    meets = F.transform(every, lambda block: F.struct(own_row.alias("low"), block.alias("high")))
    rest = parts.join(left, group).select(
        "id", group, F.inline(F.when(F.col("apart"), F.array_union(met, meets)).otherwise(met))
    )
    more = compare(keep(rest, "cells-apart"))
    return connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def distinct_sets(measured: DataFrame) -> DataFrame:
    """One row (id, size, least, member) per distinct set among rows (doc, digest, id, check, size).

    ``id`` and ``check`` are two digests of the set, ``doc`` the document's key
    and ``digest`` that of its text: keys may be NULL or shared by several texts.
    ``member`` names one row with that set, ``least`` is the set's least key.
    Empty sets are left out.
    """
    member = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "digest"))
    sets = measured.filter("size > 0").groupBy("id", "check")
    return keep(sets.agg(F.min("doc").alias("least"), member.alias("member"), F.first("size").alias("size")), "sets")


def rows_of(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``rows`` (doc, digest, ...) that stand for ``sets``, with the set's ``id``.

    Repeated rows come repeatedly.
    """
    named = sets.select("id", F.col("member.doc").alias("of"), F.col("member.digest").alias("digest"))
    # Long texts and sketches stay where they are if the names are few.
    named = hint_if_small(keep(named, "named-rows"))
    return rows.join(named, "digest").filter(F.col("doc").eqNullSafe(F.col("of"))).drop("doc", "digest", "of")


def label_documents(measured: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Every measured row with ``component_id``, the least key of all sets joined with its own,
    and ``leader``, the row that stands for them.

    An empty set's component is the row's own key, and its leader is NULL.
    """
    joined = sets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = joined.groupBy("component").agg(F.min("least").alias("component_id"), F.min("member").alias("leader"))
    labels = joined.join(heads, "component").select("id", "check", "component_id", "leader")
    rows = measured.join(labels, ["id", "check"], "left")
    return rows.withColumn("component_id", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc")))
