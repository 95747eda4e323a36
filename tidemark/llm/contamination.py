"""Find and remove documents that hold passages of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import Fingerprints, byte_table, lower_table, mix, text_slices, word_spans
from tidemark.llm.tables import read_table

#: Words that must match one after another; shorter items must match whole.
WINDOW = 10
#: Benchmark words that are sent to the executors at once; more go in turn.
BLOCK_WORDS = 5_000_000
#: Bytes of word characters: ASCII letters and digits, and all beyond ASCII.
WORD_BYTES = byte_table([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])
LOWER = lower_table()


class Windows(NamedTuple):
    """Suffixes of benchmark items, cut to the window's length.

    ``vocabulary`` holds the hashes of all their words in order, and ``words``
    the places in it, counted from 1 (0 beyond ``lengths``). ``items`` has the
    items in which window i occurs, from ``firsts[i]`` up to ``firsts[i + 1]``.
    ``alike`` is the first window that occurs in the same items as window i.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    alike: np.ndarray
    names: list[str]


def _hashed_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lowered = LOWER[data]
    starts, stops, first = word_spans(lowered, ends, WORD_BYTES)
    return Fingerprints(lowered).of(starts, stops), first


def item_windows(items: list[tuple[str, str]], window: int = WINDOW) -> Windows:
    """All windows of some (item_id, text) pairs; items without words have none."""
    texts = [text.encode() for _, text in items]
    ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    hashes, first = _hashed_words(np.frombuffer(b"".join(texts), np.uint8), ends)
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    owner = np.repeat(np.arange(len(items)), counts)
    start = np.arange(len(owner)) + np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)])[:-1], counts)
    lengths = np.minimum(sizes[owner], window)
    inside = np.arange(window) < lengths[:, None]
    vocabulary, places = np.unique(hashes, return_inverse=True)
    words = np.where(inside, np.pad(places.ravel() + 1, (0, window))[start[:, None] + np.arange(window)], 0)
    words, same = np.unique(words, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([same.ravel(), owner], axis=1), axis=0)
    firsts = np.searchsorted(pairs[:, 0], np.arange(len(words) + 1))
    sets = np.zeros(len(pairs) + 1, np.uint64)
    np.cumsum(mix(pairs[:, 1].astype(np.uint64) + np.uint64(1)), out=sets[1:])
    _, example, kind = np.unique(sets[firsts[1:]] - sets[firsts[:-1]], return_index=True, return_inverse=True)
    names = [name for name, _ in items]
    return Windows(vocabulary, words, (words != 0).sum(axis=1), pairs[:, 1], firsts, example[kind.ravel()], names)


def _suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at ``starts`` in the order of their first ``depth`` words."""
    bits = int(words.max(initial=0)).bit_length() or 1
    together = min(63 // bits, depth)  # words that one sorting key holds
    keys = []
    for k in range(0, depth, together):
        key = np.zeros(len(starts), np.int64)
        for j in range(k, min(k + together, depth)):
            key = (key << bits) | words[starts + j]
        keys.append(key)
    return starts[np.lexsort(keys[::-1])]


def _bound(words: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: the first suffix not below (``after``: above) each wanted sequence."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(suffixes))
    steps = np.arange(wanted.shape[1])
    used = steps < lengths[:, None]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        found = words[suffixes[middle][:, None] + steps]
        differs = (found != wanted[open_]) & used[open_]
        at = differs.argmax(axis=1)
        row = np.arange(len(open_))
        below = np.where(differs[row, at], found[row, at] < wanted[open_, at], after)
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def _find(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """All (position of a word, window that starts there) in one shard's texts."""
    width, texts = windows.words.shape[1], len(first) - 1
    known = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    place = np.arange(len(hashes)) + np.repeat(np.arange(texts), np.diff(first))
    words = np.zeros(len(hashes) + texts + width, np.int64)  # 0: end of a text, or a word of no item
    words[place] = np.where(windows.vocabulary[known] == hashes, known + 1, 0)
    # Only suffixes that begin with enough of the items' words can match.
    end = np.flatnonzero(words == 0)
    run = np.diff(end, prepend=-1) - 1
    some = np.flatnonzero(run >= windows.lengths.min())
    count = run[some] - windows.lengths.min() + 1
    starts = np.repeat(end[some] - run[some] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    suffixes = _suffix_array(words, starts, width)
    low = _bound(words, suffixes, windows.words, windows.lengths, after=False)
    count = _bound(words, suffixes, windows.words, windows.lengths, after=True) - low
    hits = suffixes[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
    return hits - np.searchsorted(first[1:] + np.arange(texts), hits, "right"), np.repeat(np.arange(len(low)), count)


def _lists(firsts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), values)


def _matches(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[pa.Array, pa.Array]:
    """For each text its matched runs of words, and the items they come from."""
    texts = len(first) - 1
    at, window = (np.zeros(0, np.int64),) * 2
    if len(hashes) and len(windows.words):
        at, window = _find(hashes, first, windows)
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + windows.lengths[window], -1)
    hit = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
    border = np.zeros(len(hashes) + 1, bool)  # runs end with their text
    border[first] = True
    starts = np.flatnonzero(hit[1:-1] & (~hit[:-2] | border[:-1]))
    stops = np.flatnonzero(hit[1:-1] & (~hit[2:] | border[1:])) + 1
    text = np.searchsorted(first, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(starts - first[text], pa.int32()), pa.array(stops - first[text], pa.int32())], ["start", "end"]
    )
    upto = np.arange(texts + 1)
    owner, item = _items_of(np.searchsorted(first, at, "right") - 1, window, windows)
    names = pa.array(windows.names, pa.string()).take(pa.array(item, pa.int64()))
    return _lists(np.searchsorted(text, upto), runs), _lists(np.searchsorted(owner, upto), names)


def _items_of(text: np.ndarray, window: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, item) pairs behind some (text, window) hits, in order.

    Many items can share a passage, and a text can repeat it. So each text lists
    the items of its windows once for all windows that occur in the same items.
    """
    text, window = np.divmod(np.unique(text * len(windows.words) + windows.alike[window]), max(1, len(windows.words)))
    counts = windows.firsts[window + 1] - windows.firsts[window]
    item = windows.items[np.repeat(windows.firsts[window] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
    return np.divmod(np.unique(np.repeat(text, counts) * len(windows.names) + item), max(1, len(windows.names)))


def _blocks(benchmark: DataFrame, words: int) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of about ``words`` words; rows without text or id have nothing to match."""
    block, size, full = [], 0, 0
    usable = benchmark.select(F.col("item_id").cast("string"), "text").dropna()
    for name, text in usable.toLocalIterator():
        block.append((name, text))
        size += text.count(" ") + 1
        if size >= words:
            yield block
            block, size, full = [], 0, full + 1
    if block or not full:
        yield block


def _union_of_runs(runs: Column) -> Column:
    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= run["start"]), joined).otherwise(
            F.concat(done, F.array(run))
        )

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(F.array_sort(runs), none, add)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``items`` to every row of ``docs``.

    Every shard of documents gets a suffix array over its words, in which each
    suffix of each benchmark item is looked up by binary search. ``matches``
    lists the longest matched runs as word positions [start, end) and ``items``
    the matched items' ids in order. Case of A-Z, white space and ASCII
    punctuation don't count. Words are compared by 64-bit hashes.

    NULL and blank texts have no words and match nothing; nor do items without
    words, text or id. Repeated rows are matched alike, repeated items count
    once. Other columns stay as they are. A benchmark of more than
    ``block_words`` words is looked up in several passes.
    """
    found = docs.select(*(c for c in docs.columns if c not in ("n_words", "matches", "items")))
    columns = found.columns
    passes = []
    for items in _blocks(benchmark, block_words):
        passes.append(f"_pass_{len(passes)}")
        found = _look_up(found, item_windows(items, window), passes[-1])
    runs = F.concat(*(F.col(p)["matches"] for p in passes))
    return found.select(
        *columns,
        F.col(passes[0])["n_words"].alias("n_words"),
        (runs if len(passes) == 1 else _union_of_runs(runs)).alias("matches"),
        F.array_sort(F.array_distinct(F.concat(*(F.col(p)["items"] for p in passes)))).alias("items"),
    )


def _look_up(docs: DataFrame, windows: Windows, name: str) -> DataFrame:
    """Add a struct column with what ``windows`` match in the column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    found = "struct<n_words:bigint,matches:array<struct<start:int,end:int>>,items:array<string>>"
    schema = docs.withColumn(name, F.lit(None).cast(found)).schema

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, first = _hashed_words(part.data, part.ends)
            columns = [pa.array(np.diff(first), pa.int64()), *_matches(hashes, first, shared.value)]
            added = pa.StructArray.from_arrays(columns, ["n_words", "matches", "items"])
            yield pa.RecordBatch.from_arrays([*part.rows.columns, added], [*part.rows.schema.names, name])

    return docs.mapInArrow(match, schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of the benchmark."""
    found = find_contamination(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.filter(F.size("matches") == 0).select("row.*")


def contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
