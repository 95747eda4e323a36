"""Group near-duplicate documents with SetSketch registers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import Fingerprints, byte_table, lower_table, mix, text_slices, word_spans
from tidemark.llm.linking import distinct_sets, group_linked, label_documents, rows_of, spanning_forest
from tidemark.llm.tables import hint_if_small, keep, read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: 48 bands of 5 registers miss a pair at 80 % similarity once in 2 * 10**8.
BANDS, ROWS = 48, 5
REGISTERS = BANDS * ROWS
#: The registers hold powers of this base.
BASE = 1.001
#: Estimates are this far off at most (5 standard deviations at 80 %).
MARGIN = 0.13
#: Sketches of a group that are compared in one go; larger groups are split.
BLOCK = 1000
#: Shingles of a group that are compared in one go, each set counting as SET_COST more.
BLOCK_SHINGLES, SET_COST = 1_000_000, 1000
#: Pairs of sketches that are compared in one go, to bound memory.
PAIRS = 4000
WORD_BYTES = ~byte_table([(0x20, 0x20), (0x09, 0x0D)])
LOWER = lower_table()
_HASH_BITS = 52


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each text's begin.

    A text of fewer words, but not none, is one shingle.
    """
    lowered = LOWER[data]
    starts, stops, first = word_spans(lowered, ends, WORD_BYTES)
    hashes = np.pad(Fingerprints(lowered).of(starts, stops), (0, words))
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(text)) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    shingles = np.zeros(len(text), np.uint64)
    for k in range(words):
        # Texts shorter than a shingle must not read on into the next text.
        word = np.where(k < sizes[text], hashes[at + k], np.uint64(k + 1))
        shingles = mix(shingles * np.uint64(31) + word)
    keys = (text.astype(np.uint64) << np.uint64(_HASH_BITS)) | (shingles >> np.uint64(64 - _HASH_BITS))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    owner = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
    return keys & np.uint64((1 << _HASH_BITS) - 1), np.searchsorted(owner, np.arange(len(sizes) + 1))


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set: the exponents of truncated minima."""
    rng = np.random.default_rng(17)
    flips = rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
    factors = rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    some = np.flatnonzero(np.diff(first))
    least = np.full((REGISTERS, len(first) - 1), 2**32 - 1, np.uint32)
    values = shingles.astype(np.uint32)
    if len(some):
        for k in range(REGISTERS):
            least[k, some] = np.minimum.reduceat((values ^ flips[k]) * factors[k], first[some])
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32)
    return np.clip(1000 - np.log(exponential) / np.log(BASE), 0, 65535).astype(np.uint16)


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            shingles, first = shingle_sets(part.data, part.ends, words)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(k)))]) for k in (1, 2)]
            rows = registers(shingles, first)
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("doc"),
                    part.rows.column("digest"),
                    *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array([row.tobytes() for row in rows], pa.binary()),
                ],
                ["doc", "digest", "id", "check", "size", "sketch"],
            )

    return sketch


def full_sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            shingles, first = shingle_sets(part.data, part.ends, words)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.rows.column("id"), lists], ["id", "shingles"])

    return sets


def looks_similar(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float, step: float = 0.005
) -> np.ndarray:
    """Whether the most likely Jaccard similarity of pairs of sketches is at least ``least``.

    The joint likelihood of two sketches with known set sizes has one peak, so it
    lies above ``least`` if the likelihood still rises there.
    """
    above = (a > b).sum(axis=1)[:, None]
    below = (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    similarity = np.array([least - step, least + step])

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    more, less = chance(u - (1 - u) * similarity), chance(1 - u - u * similarity)
    same = np.maximum(1 - more - less, 1e-9)
    likelihood = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(same)
    possible = np.minimum(size_a, size_b) >= least * np.maximum(size_a, size_b)
    return possible & (likelihood[:, 1] >= likelihood[:, 0])


def likely_links(
    sketches: np.ndarray, sizes: np.ndarray, first: np.ndarray, likely: float
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members of a bucket whose sketches look similar.

    ``first`` has the first member of each bucket and the end. Every member is
    compared with its bucket's first one. Only where that leaves some out are
    the bucket's members compared with each other.
    """

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.zeros(len(a), bool)
        for at in range(0, len(a), PAIRS):
            x, y = a[at : at + PAIRS], b[at : at + PAIRS]
            near = np.flatnonzero((sketches[x] == sketches[y]).mean(axis=1) > likely - 0.2)
            x, y = x[near], y[near]
            found[at + near] = looks_similar(sketches[x], sketches[y], sizes[x], sizes[y], likely)
        return found

    count = np.diff(first)
    head = np.repeat(first[:-1], count)
    members = np.arange(len(head))
    joined = similar(head, members)
    left_out = np.add.reduceat(~joined, first[:-1]) if len(count) else count
    simple = (left_out == 0) | (count == 2)
    star = np.flatnonzero(joined & (members != head) & simple[np.repeat(np.arange(len(count)), count)])
    links = [(head[star], star)]
    for k in np.flatnonzero(~simple):
        a, b = np.triu_indices(count[k], 1)
        near = np.zeros((count[k], count[k]), bool)
        near[a, b] = similar(first[k] + a, first[k] + b)
        a, b = spanning_forest(near | near.T)
        links.append((first[k] + a, first[k] + b))
    return np.concatenate([x[0] for x in links]), np.concatenate([x[1] for x in links])


def _compare_sketches(likely: float):
    """Links between the members of buckets, which arrive one bucket after another."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        ids = rows.column("id").to_numpy()
        sizes = rows.column("size").to_numpy().astype(float)
        a, b = likely_links(data, sizes, _bucket_starts(rows), likely)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            last = int(_bucket_starts(rows)[-2]) if len(rows) else 0  # this bucket may go on
            waiting = rows.slice(last)
            if last:
                yield links(rows.slice(0, last))
        if waiting:
            yield links(waiting)

    return compare


def _bucket_starts(rows: pa.Table) -> np.ndarray:
    keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")])
    new = np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]])
    return np.flatnonzero(new)


def _families(sets: DataFrame, likely: float) -> DataFrame:
    """Groups of sets (id, component) that keep all similar pairs together.

    Sets meet in the buckets of their bands, where their sketches are compared.
    """
    width = 2 * ROWS
    bands = F.array(*(F.xxhash64(F.substring("sketch", k * width + 1, width), F.lit(k)) for k in range(BANDS)))

    def compare(cells: DataFrame) -> DataFrame:
        return (
            cells.join(sets.select("id", "size", "sketch"), "id")
            .repartition("bucket", "low", "high")
            .sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(_compare_sketches(likely), "a long, b long")
        )

    return group_linked(sets.select("id", F.explode(bands).alias("bucket")), "bucket", compare, BLOCK)


def _exact_links(percent: int):
    """Links between sets of one cell whose similarity is high enough, as a spanning forest."""

    def links(members: pa.Table) -> pa.Table:
        ids = members.column("id").to_numpy()
        lists = members.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        several = times > 1
        use = several[column.ravel()]
        owner, column = owner[use], (np.cumsum(several) - 1)[column.ravel()[use]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        width = 4096  # shingles at a time
        for at in range(0, int(several.sum()), width):
            low, high = np.searchsorted(column, [at, at + width])
            holds = np.zeros((len(ids), width), np.float32)
            holds[owner[low:high], column[low:high] - at] = 1
            shared += holds @ holds.T
        union = sizes[:, None] + sizes - shared
        near = shared * 100 >= union * percent
        np.fill_diagonal(near, False)
        a, b = spanning_forest(near)
        return pa.table({"a": ids[a], "b": ids[b]})

    return links


def _grouped(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """Each document (doc, digest) with its set's ``size``, its ``component_id`` and the group's ``leader``."""
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).withColumn("digest", F.xxhash64("text"))
    columns = "doc long, digest long, id long, check long, size long, sketch binary"
    measured = keep(source.mapInArrow(_sketches(words), columns), "sketches")
    sets = distinct_sets(measured.drop("sketch"))
    sketches = rows_of(measured.select("doc", "digest", "size", "sketch"), sets).dropDuplicates(["id"])
    families = keep(_families(keep(sketches, "distinct-sketches"), percent / 100 - MARGIN), "families")
    members = families.select("id", "component").union(families.selectExpr("component", "component")).distinct()
    members = members.join(sets.select("id", "size"), "id").withColumnRenamed("component", "family")

    def compare(cells: DataFrame) -> DataFrame:
        some = hint_if_small(keep(cells.select("id").distinct(), "members"))
        texts = rows_of(source, sets.join(some, "id"))
        full = texts.mapInArrow(full_sets(words), "id long, shingles array<long>").dropDuplicates(["id"])
        by_cell = cells.join(full, "id").groupBy("family", "low", "high")
        return by_cell.applyInArrow(_exact_links(percent), "a long, b long")

    found = group_linked(members, "family", compare, BLOCK_SHINGLES, F.col("size") + SET_COST)
    return label_documents(measured.drop("sketch"), sets, found)


def group_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document: (key, n_shingles, component_id).

    A document is the set of its distinct word shingles; words stand between
    ASCII white space, with A-Z in lower case. Two documents are linked when
    their sets' Jaccard similarity is at least ``percent``; ``component_id`` is
    the least key that links lead to. Equal sets are joined first. The others
    are sketched and meet in the buckets of their bands, where the sketches'
    joint likelihood joins them into families; inside a family the links are
    confirmed on the full sets.

    NULL and blank texts have an empty set and are linked with nothing; their
    component is their own key. Repeated rows, rows that share a key and rows
    with a NULL key each keep their row and their links; a group of NULL keys
    only has a NULL component. An empty table gives an empty result. Keys are
    integers; other columns are not read.
    """
    found = _grouped(docs, words, percent, key, text)
    return found.select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document that leads each near-duplicate group, with all its columns.

    Documents are told apart by ``doc_id`` and text together, so a NULL or
    shared ``doc_id`` loses none. Rows that repeat both count as one document.
    """
    leads = (F.col("size") == 0) | F.struct("doc", "digest").eqNullSafe(F.struct("leader.doc", "leader.digest"))
    leaders = _grouped(docs, SHINGLE_WORDS, SIMILARITY_PERCENT, "doc_id", "text").filter(leads).select("doc", "digest")
    leaders = keep(leaders, "leaders")
    same = F.col("doc_id").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("digest"))
    kept = docs.join(leaders, same, "left_semi")
    rows, different = leaders.count(), leaders.distinct().count()
    if rows == different:
        return kept
    return kept.withColumn("_digest", F.xxhash64("text")).dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def near_duplicate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    groups = group_near_duplicates(read_table(spark, tables_dir, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
