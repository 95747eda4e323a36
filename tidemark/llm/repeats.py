"""Remove long passages that occur more than once in a corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts
anywhere else. Comparing every suffix of the corpus with every other would move
many times the corpus, so suffixes are put into buckets first. Each string of
that length has a landmark: among its pieces of ``PIECE`` bytes the one with the
least hash. Equal strings have equal landmarks at equal places, so a suffix only
has to be compared inside the bucket of its landmark, and one whose landmark
occurs once has no twin. Suffixes with the same landmark lie side by side: they
form a stretch, and copies of a whole stretch are settled by one comparison.
Only stretches that are alike in part are compared suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import Fingerprints, text_slices
from tidemark.llm.tables import hint_if_small, keep, read_table

LENGTH = 400
PIECE = 200
#: Ranges that may be sent to all executors at once (about 40 bytes each).
LIST_ENTRIES = 2_000_000
_PLACE_BITS = np.uint64(31)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value among ``width`` neighbours from each place on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, ends: np.ndarray, length: int, piece: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one landmark: text, first and last start, bucket, content."""
    prints = Fingerprints(data)
    sizes = np.diff(ends)
    count = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), count)
    if not len(text):
        return (np.zeros(0, np.int64),) * 5
    start = np.arange(len(text)) + np.repeat(ends[:-1] - (np.cumsum(count) - count), count)
    pieces = prints.rolling(piece)
    places = np.arange(len(pieces), dtype=np.uint64)
    least = _sliding_least((pieces >> _PLACE_BITS << _PLACE_BITS) | places, length - piece + 1)[start]
    landmark = (least & np.uint64(2**31 - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (landmark[1:] != landmark[:-1]) | (text[1:] != text[:-1])]))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    return text[new], first, last, pieces[landmark[new]], prints.of(first, last + length)


def _find_stretches(length: int, piece: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            text, first, last, bucket, content = stretches(part.data, part.ends, length, piece)
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.rows.column(c).take(pa.array(text)) for c in ("id", "print")),
                    pa.array((first - part.ends[text]).astype(np.int32)),
                    pa.array((last - part.ends[text]).astype(np.int32)),
                    pa.array(bucket.view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                ["id", "print", "first", "last", "bucket", "content"],
            )

    return find


def _ranges(part: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Row, first and last start of each range in a list column, and the ranges themselves."""
    lists = part.column(column)
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    flat = lists.flatten()
    return rows, flat.field("first").to_numpy().astype(np.int64), flat.field("last").to_numpy().astype(np.int64), flat


def _single_suffixes(length: int):
    """One row for each suffix that starts in the given ranges."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            row, first, last, flat = _ranges(part.rows, "ranges")
            count = last - first + 1
            which = np.repeat(np.arange(len(row)), count)
            start = np.arange(len(which)) + np.repeat(first - (np.cumsum(count) - count), count)
            at = start + part.ends[row[which]]
            keys = Fingerprints(part.data).of(at, at + length)
            owner = pa.array(row[which])
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.rows.column(c).take(owner) for c in ("id", "print")),
                    pa.array(start.astype(np.int32)),
                    pa.array(keys.view(np.int64)),
                    flat.field("open").take(pa.array(which)),
                ],
                ["id", "print", "start", "suffix", "open"],
            )

    return suffixes


def _join_ranges(length: int):
    """Join a text's ranges where the strings that start in them overlap or touch."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, first, last, _ = _ranges(batch, "ranges")
            if not len(row):
                continue
            order = np.lexsort((first, row))
            # Every text gets a stretch of numbers of its own.
            shift = row[order] * (int(last.max()) + length + 2)
            first, last = first[order] + shift, np.maximum.accumulate(last[order] + shift)
            new = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1] + length]))
            ends = last[np.append(new[1:], len(last)) - 1]
            joined = pa.StructArray.from_arrays(
                [pa.array((x - shift[new]).astype(np.int32)) for x in (first[new], ends)], ["first", "last"]
            )
            owner = np.searchsorted(row[order][new], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(owner, pa.int32()), joined)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("print"), lists], ["id", "print", "ranges"])

    return join


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            row, first, last, _ = _ranges(part.rows, "ranges")
            depth = np.zeros(len(part.data) + 1, np.int64)
            np.add.at(depth, first + part.ends[row], 1)
            np.add.at(depth, last + length + part.ends[row], -1)
            gone = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
            border = np.zeros(len(part.data) + 1, bool)
            border[part.ends] = True
            starts = np.flatnonzero(gone[1:-1] & (~gone[:-2] | border[:-1]))
            stops = np.flatnonzero(gone[1:-1] & (~gone[2:] | border[1:])) + 1
            text = np.searchsorted(part.ends, starts, "right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array((x - part.ends[text]).astype(np.int32)) for x in (starts, stops)], ["start", "end"]
            )
            kept = ~gone[1:-1]
            left = np.concatenate([[0], np.cumsum(kept)])[part.ends]
            data = part.data[kept]
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("row"),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(text, np.arange(len(part.ends))), pa.int32()), runs
                    ),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(part.ends) - 1,
                        [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data)],
                    ),
                ],
                ["row", "removed", "kept"],
            )

    return cut


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, piece: int = PIECE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``removed`` and ``kept`` to every row of ``docs``.

    ``removed`` lists the runs of bytes [start, end) that are covered by a
    string of ``length`` bytes which also starts elsewhere, in the same text or
    another; ``kept`` is the UTF-8 text without them. All copies of a passage
    go. Suffixes are compared by 64-bit fingerprints.

    NULL texts count as empty; texts shorter than ``length`` stay whole.
    Repeated rows are copies of each other. An empty table gives an empty
    result. Other columns stay as they are.
    """
    # Key and checksum name a text; rows that share both are the same text.
    source = docs.select(
        F.struct("*").alias("row"), F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text")
    )
    texts = source.select("id", "print", "text")
    name = ["id", "print"]
    columns = "id long, print long, first int, last int, bucket long, content long"
    found = keep(texts.filter(F.octet_length("text") >= length).mapInArrow(_find_stretches(length, piece), columns), "stretches")
    several = keep(found.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket"), "buckets")
    shared = keep(found.join(hint_if_small(several), "bucket"), "shared-stretches")

    one = F.min(F.struct("id", "print", "first", "last")).alias("one")
    contents = keep(shared.groupBy("bucket", "content").agg(F.count("*").alias("copies"), one), "contents")
    mixed = contents.groupBy("bucket").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
    mixed = mixed.filter("kinds > 1 and least = 1").select("bucket")
    alike = contents.join(mixed, "bucket").select("one.*", (F.col("copies") == 1).alias("open"))
    ranges = alike.groupBy(name).agg(F.collect_list(F.struct("first", "last", "open")).alias("ranges"))
    suffixes = keep(
        texts.join(hint_if_small(keep(ranges, "ranges"), LIST_ENTRIES, "ranges"), name)
        .dropDuplicates(name)
        .mapInArrow(_single_suffixes(length), "id long, print long, start int, suffix long, open boolean"),
        "suffixes",
    )
    twice = suffixes.groupBy("suffix").agg(F.count("*").alias("n"), F.max("open").alias("open")).filter("n > 1 and open")
    single = suffixes.filter("open").join(twice.select("suffix"), "suffix")
    single = single.select(*name, F.col("start").alias("first"), F.col("start").alias("last"))

    copied = contents.filter("copies > 1").select("bucket", "content")
    whole = shared.join(copied, ["bucket", "content"]).select(*name, "first", "last")
    repeated = whole.union(single).groupBy(name).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    repeated = repeated.mapInArrow(_join_ranges(length), "id long, print long, ranges array<struct<first:int,last:int>>")
    runs = F.lit(None).cast("array<struct<start:int,end:int>>")
    schema = source.select("row", runs.alias("removed"), F.lit(None).cast("binary").alias("kept")).schema
    return (
        source.join(hint_if_small(keep(repeated, "repeated"), LIST_ENTRIES, "ranges"), name, "left")
        .select("row", "text", "ranges")
        .mapInArrow(_cut(length), schema)
        .select("row.*", "removed", "kept")
    )


def repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
