"""How far the sources of a language differ in their words.

A group's share of a term depends only on how often the group has it. So terms
are kept as bitsets, one per group, count and block of 64 terms. ANDing two
groups' bitsets and counting bits gives the number of terms that one has i times
and the other j times; each such cell counts the divergence of one term that
often. Terms that a group lacks need no bitset: they are what its others leave.
Blocks hold terms of about equal frequency, so that few bitsets describe them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.buffers import Fingerprints, byte_table, lower_table, mix, text_slices, word_spans
from tidemark.llm.tables import keep, read_table

#: A term counts if at least so many documents of the language have it.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Pairs of bitsets that are compared at once.
PAIRS_AT_ONCE = 500_000
LOWER = lower_table()
TERM_BYTES = byte_table([(0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
_GROUP = ["lang", "source"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each group of a slice of texts, and documents that have it."""
    for part in text_slices(batches, "text"):
        data = LOWER[part.data]
        starts, stops, first = word_spans(data, part.ends, TERM_BYTES)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        term = Fingerprints(data).of(starts, stops)
        group = part.rows.column("group").to_numpy().view(np.uint64)[text]
        by_text, at, count = np.unique(mix(term + text.astype(np.uint64)), return_index=True, return_counts=True)
        _, some, own = np.unique(mix(term[at] ^ mix(group[at])), return_index=True, return_inverse=True)
        ends = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[TERM_BYTES[data]]))
        some_at = at[some]
        yield pa.RecordBatch.from_arrays(
            [
                *(part.rows.column(c).take(pa.array(text[some_at])) for c in ("group", "of")),
                terms.take(pa.array(some_at)),
                pa.array(np.bincount(own, count, len(some)).astype(np.int64)),
                pa.array(np.bincount(own, minlength=len(some))),
            ],
            ["group", "of", "term", "n", "documents"],
        )


def _share(count: str, total: str = "total") -> Column:
    """1 + the smoothed share of a term in a group, in units of 1 / SCALE, rounded down."""
    one, exact = f"cast({SCALE} as decimal(10, 0))", "decimal(20, 0)"
    return F.expr(f"1 + {one} * cast({count} + 1 as {exact}) div cast({total} + terms as {exact})")


def _divergence(p: str, q: str) -> Column:
    """What a term with shares ``p`` and ``q`` adds; the square has at most 61 bits."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _pair_sums(parts: list[np.ndarray]) -> np.ndarray:
    """One column for each pair of groups, with the sum of its values in the last row."""
    a, b, value = np.concatenate(parts, axis=1)
    order = np.lexsort((b, a))
    a, b, value = a[order], b[order], value[order]
    new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
    return np.stack([a[new], b[new], np.add.reduceat(value, new) if len(new) else value])


def _of_block(group: np.ndarray, share: np.ndarray, none: np.ndarray, bits: np.ndarray) -> Iterator[np.ndarray]:
    """Compare the bitsets of one block with each other, some at a time."""

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    step = max(1, PAIRS_AT_ONCE // len(group))
    for at in range(0, len(group), step):
        some = slice(at, at + step)
        both = np.bitwise_count(bits[some, None] & bits[None, :])
        both[group[some, None] == group[None, :]] = 0
        a, b = np.nonzero(both)
        cells, a = both[a, b].astype(np.int64), a + at
        p, q, p0, q0 = share[a], share[b], none[a], none[b]
        value = cells * (divergence(p, q) - divergence(p, q0) - divergence(p0, q) + divergence(p0, q0))
        yield _pair_sums([np.stack([group[a], group[b], value])])


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the terms that both groups of a pair have: the divergence, less what it is if either lacks them.

    The bitsets of a block come one after the other, in one batch or several.
    """

    def blocks() -> Iterator[list[np.ndarray]]:
        rest = None
        for batch in batches:
            rows = [batch.column(c).to_numpy() for c in ("block", "group", "share", "none", "bits")]
            rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows, strict=True)]
            cuts = [0, *(np.flatnonzero(np.diff(rows[0])) + 1)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                yield [x[start:stop] for x in rows[1:]]
            rest = [x[cuts[-1] :] for x in rows]
        if rest is not None and len(rest[0]):
            yield rest[1:]

    def batch_of(sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["a", "b", "value"])

    sums, size = [], 0
    for group, share, none, bits in blocks():
        for part in _of_block(group, share, none, bits.view(np.uint64)):
            sums.append(part)
            size += part.shape[1]
            if size > PAIRS_AT_ONCE:
                sums = [_pair_sums(sums)]
                size = sums[0].shape[1]
                if size > PAIRS_AT_ONCE // 2:
                    yield batch_of(sums[0])
                    sums, size = [], 0
    if sums:
        yield batch_of(_pair_sums(sums))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How much each source's words differ from the others of its language, and in which terms.

    Terms are runs of letters, with A-Z in lower case and all characters beyond
    ASCII as letters. A language keeps the terms that ``least_documents`` of its
    documents have. The share of a term in a group is smoothed by one
    occurrence; a term with the shares p and q adds (p - q)**2 / q.

    Returns lang, source, part, item, value and rank. Part ``pair`` has all other
    sources of the language as items, with the sum over all kept terms. Part
    ``term`` has the ``top_terms`` terms that the source uses more than its
    language does. Items with the greatest value come first, then by name.

    NULL texts, languages and sources count as empty strings. A group without
    terms has its pairs too. Repeated rows count each time. An empty table gives
    an empty result. Other columns are not read.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", *_GROUP)))
    texts = texts.withColumns({"group": F.xxhash64(*_GROUP), "of": F.xxhash64("lang")})
    counted = texts.select("text", "group", "of").mapInArrow(_count_terms, "group long, of long, term string, n long, documents long")
    counted = keep(counted.groupBy("group", "of", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "terms")
    terms = counted.groupBy("of", "term").agg(F.sum("n").alias("all"), F.sum("documents").alias("documents"))
    terms = terms.filter(F.col("documents") >= least_documents).drop("documents").sortWithinPartitions("of", "all")
    terms = keep(terms.withColumn("id", F.monotonically_increasing_id()), "kept-terms")
    kept = keep(counted.drop("documents").join(terms, ["of", "term"]), "kept-counts")

    langs = terms.groupBy("of").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = kept.groupBy("group").agg(F.sum("n").alias("total"), F.count("*").alias("present"))
    groups = texts.select("group", "of", *_GROUP).distinct().join(totals, "group", "left").join(langs, "of", "left")
    groups = keep(groups.fillna(0), "groups")
    # A language without kept terms has no shares.
    groups = groups.withColumn("none", F.when(F.col("terms") > 0, _share("0")))

    placed = kept.drop("of").join(groups, "group")
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    sets = placed.groupBy("group", "n", F.shiftright("id", 6).alias("block"), _share("n").alias("share"), "none")
    sets = keep(sets.agg(F.bit_or(bit).alias("bits")), "bitsets")
    by_block = sets.select("block", "group", "share", "none", "bits").repartition("block").sortWithinPartitions("block")
    shared = by_block.mapInArrow(_shared_terms, "a long, b long, value long")

    # As if no term were shared: each group's own terms against the other's share of a missing one.
    levels = sets.groupBy("group", "share").agg(F.sum(F.bit_count("bits")).alias("cells"))
    own = groups.select("of", F.col("group").alias("a"), F.col("none").alias("p0"), F.col("present").alias("in_a"), "terms")
    other = groups.select("of", F.col("group").alias("b"), F.col("none").alias("q0"), F.col("present").alias("in_b"))
    pairs = keep(own.join(other, "of").filter("a <> b"), "pairs")
    first = pairs.join(levels, F.col("a") == F.col("group")).select("a", "b", (F.col("cells") * _divergence("share", "q0")).alias("value"))
    second = pairs.join(levels, F.col("b") == F.col("group")).select("a", "b", (F.col("cells") * _divergence("p0", "share")).alias("value"))
    neither = pairs.select("a", "b", F.coalesce((F.col("terms") - F.col("in_a") - F.col("in_b")) * _divergence("p0", "q0"), F.lit(0)))
    value = F.sum(F.col("value").cast("decimal(20, 0)")).cast("long").alias("value")
    pairs = shared.union(first).union(second).union(neither).groupBy("a", "b").agg(value)
    names = groups.select("group", *_GROUP)
    pairs = pairs.join(names.withColumnRenamed("group", "a"), "a").join(names.select(F.col("group").alias("b"), F.col("source").alias("item")), "b")

    used_more = placed.withColumns({"p": _share("n"), "q": _share("all", "lang_total")}).filter("p > q")
    used_more = used_more.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _divergence("p", "q").alias("value"))
    order = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    of_pairs = pairs.select(*_GROUP, F.lit("pair").alias("part"), "item", "value")
    return of_pairs.select("*", order).union(used_more.select("*", order).filter(F.col("rank") <= top_terms))


def divergence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of the documents differ in their words."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
