"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Sets of about the same size share a band. For a band it is known in how many
shingles two similar sets can differ at most. Hashing cuts the universe of
shingles into more parts than that, so similar sets agree in a whole part, and
meet there: each (band, part, content) is a tile. Inside the families that
tiles form, bitmaps bound the overlap of two sets from above, and only pairs
that pass are intersected. No similar pair is missed, and no common shingle
brings unlike sets together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import mix, text_slices
from tidemark.llm.components import connected_components
from tidemark.llm.linking import distinct_sets, group_linked, label_documents, rows_of
from tidemark.llm.near_duplicates import full_sets, shingle_sets
from tidemark.llm.tables import hint_if_small, keep, read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Upper set sizes of neighbouring bands have about this ratio.
BAND_RATIO = 1.3
#: Other cuts into parts for sets that leave too many parts empty.
CUTS = 8
#: Shingles that are compared in one go, each set counting as SET_COST more.
BLOCK_SHINGLES, SET_COST = 1_000_000, 500


def size_bands(percent: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The upper set size of each band, and the most shingles in which a similar pair differs.

    The smaller set of the pair lies in the band.
    """
    upper = [1]
    while upper[-1] < longest:
        upper.append(int(max(upper[-1] * 100 // percent + 1, upper[-1] * BAND_RATIO)))
    upper = np.array(upper, np.int64)
    return upper, (upper + upper * 100 // percent) * (100 - percent) // (100 + percent)


def tiles(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of each set as (set, tile); similar but unequal sets share one at least."""
    sizes = np.diff(first)
    upper, differ = size_bands(percent, int(sizes.max(initial=1)))
    lowest = np.searchsorted(upper, -(-sizes * percent // 100))
    highest = np.searchsorted(upper, sizes)
    owners, found = [], []
    for step in range(int((highest - lowest).max(initial=0)) + 1):
        band = lowest + step
        use = np.flatnonzero((band <= highest) & (sizes > 0) & (differ[np.minimum(band, len(upper) - 1)] > 0))
        for cut in range(CUTS):
            if not len(use):
                break
            most = differ[band[use]]
            parts = most + 1 + most // 1000
            begin = np.concatenate([[0], np.cumsum(parts)])
            count = sizes[use]
            at = np.repeat(first[use] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            values = mix(shingles[at] + np.uint64(cut * 977 + 1))
            part = np.repeat(begin[:-1], count) + (values % np.repeat(parts, count).astype(np.uint64)).astype(np.int64)
            total = int(begin[-1])
            # Sums of the parts' hashes, in two halves that a float holds exactly.
            low = np.bincount(part, (values >> np.uint64(38)).astype(float), total).astype(np.uint64)
            high = np.bincount(part, (values >> np.uint64(12) & np.uint64(2**26 - 1)).astype(float), total).astype(np.uint64)
            filled = np.bincount(part, minlength=total) > 0
            owner = np.repeat(np.arange(len(use)), parts)
            place = np.arange(total) - begin[owner]
            name = (band[use][owner] * CUTS + cut).astype(np.uint64)
            tile = mix(mix(mix(low + (name << np.uint64(40))) + high) + place.astype(np.uint64))
            # Sets that agree only in empty parts need another cut; the last one counts these too.
            poor = np.bincount(owner[~filled], minlength=len(use)) >= parts - most
            emit = filled | (poor[owner] & (cut == CUTS - 1))
            owners.append(use[owner[emit]])
            found.append(tile[emit])
            use = use[poor]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *owners]), np.concatenate([none.astype(np.uint64), *found])


def _measure(words: int, percent: int):
    """Size, digests and tiles of each document's set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            shingles, first = shingle_sets(part.data, part.ends, words)
            owner, tile = tiles(shingles, first, percent)
            ends = np.searchsorted(np.sort(owner), np.arange(len(first)))
            tile = tile[np.argsort(owner, kind="stable")]
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(k)))]) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("doc"),
                    part.rows.column("digest"),
                    *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                    pa.array(np.diff(first), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tile.view(np.int64))),
                ],
                ["doc", "digest", "id", "check", "size", "tiles"],
            )

    return measure


def bitmaps(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of bits per set, with about three bits for each shingle of the largest."""
    sizes = np.diff(first)
    words = max(1, 1 << int(sizes.max(initial=1) * 3 // 64).bit_length())
    bit = mix(shingles) & np.uint64(words * 64 - 1)
    flags = np.zeros((len(sizes), words), np.uint64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    np.bitwise_or.at(flags, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return flags


def similar_sets(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all sets of a cell that similar pairs connect.

    Sets are taken by size, each with those up to ``100 / percent`` times as
    large. Shingles that only one of two bitmaps shows bound the overlap from
    above; pairs that pass, and are not joined yet, are intersected.
    """
    sizes = np.diff(first)
    order = np.argsort(sizes, kind="stable")
    ranked, joined = sizes[order], np.arange(len(sizes))
    ends: list[tuple[int, int]] = []
    # Sets of like size share bitmaps of one width.
    top = 0
    for i in range(len(order)):
        if i >= top or ranked[i] * 100 // percent > ranked[min(top, len(order)) - 1]:
            start, top = i, int(np.searchsorted(ranked, ranked[i] * 200 // percent, "right"))
            some = order[start:top]
            at = np.concatenate([np.arange(first[k], first[k + 1]) for k in some])
            flags = bitmaps(shingles[at], np.concatenate([[0], np.cumsum(sizes[some])]))
        a = order[i]
        stop = int(np.searchsorted(ranked, ranked[i] * 100 // percent, "right"))
        near = np.arange(i + 1, stop)
        near = near[joined[order[near]] != joined[a]]
        if not len(near):
            continue
        only = np.bitwise_count(flags[i - start] & ~flags[near - start]).sum(axis=1, dtype=np.int64)
        other = np.bitwise_count(~flags[i - start] & flags[near - start]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(ranked[i] - only, ranked[near] - other)
        near = near[overlap * 100 >= (ranked[i] + ranked[near] - overlap) * percent]
        own = shingles[first[a] : first[a + 1]]
        for b in order[near]:
            if joined[b] == joined[a]:
                continue
            others = shingles[first[b] : first[b + 1]]
            at = np.searchsorted(others, own)
            shared = int((others[np.minimum(at, len(others) - 1)] == own).sum())
            if shared * 100 >= (len(own) + len(others) - shared) * percent:
                ends.append((a, b))
                joined[joined == joined[b]] = joined[a]
    links = np.array(ends, np.int64).reshape(-1, 2)
    return links[:, 0], links[:, 1]


def _links(percent: int):
    def links(members: pa.Table) -> pa.Table:
        lists = members.column("shingles").combine_chunks()
        first = lists.offsets.to_numpy().astype(np.int64)
        ids = members.column("id").to_numpy()
        a, b = similar_sets(lists.values.to_numpy().view(np.uint64), first, percent)
        return pa.table({"a": ids[a], "b": ids[b]})

    return links


def join_similar(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Groups of documents that similar pairs connect: (key, n_shingles, component_id).

    A document is the set of its distinct word shingles; words stand between
    ASCII white space, with A-Z in lower case, and a text of fewer words is one
    shingle. Two documents are linked when their sets' Jaccard similarity is at
    least ``percent``. ``component_id`` is the least key that links lead to.

    NULL and blank texts have an empty set and are linked with nothing; their
    component is their own key. Repeated rows, rows that share a key and rows
    with a NULL key each keep their row and their links; a group of NULL keys
    only has a NULL component. An empty table gives an empty result. Keys are
    integers; other columns are not read.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).withColumn("digest", F.xxhash64("text"))
    columns = "doc long, digest long, id long, check long, size long, tiles array<long>"
    measured = keep(source.mapInArrow(_measure(words, percent), columns), "set-tiles")
    members = measured.select("id", F.explode("tiles").alias("tile"))
    measured = measured.drop("tiles")
    sets = distinct_sets(measured)
    shared = members.groupBy("tile").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last")
    shared = hint_if_small(keep(shared.select("tile", "head"), "shared-tiles"))
    spokes = members.join(shared, "tile").filter("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    families = keep(connected_components(spokes), "families")
    families = families.union(families.selectExpr("component", "component")).distinct().withColumnRenamed("component", "family")

    def compare(cells: DataFrame) -> DataFrame:
        some = hint_if_small(keep(cells.select("id").distinct(), "members"))
        texts = rows_of(source, sets.join(some, "id"))
        full = texts.mapInArrow(full_sets(words), "id long, shingles array<long>").dropDuplicates(["id"])
        return cells.join(full, "id").groupBy("family", "low", "high").applyInArrow(_links(percent), "a long, b long")

    found = group_linked(families.join(sets.select("id", "size"), "id"), "family", compare, BLOCK_SHINGLES, F.col("size") + SET_COST)
    return label_documents(measured, sets, found).select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), "component_id")


def similarity_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their runs of three words."""
    return join_similar(read_table(spark, tables_dir, "documents"), words=3, percent=90)
