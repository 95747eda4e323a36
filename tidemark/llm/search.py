"""Exact top-k BM25 search of many queries at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.buffers import Fingerprints, byte_table, lower_table, text_slices, word_spans
from tidemark.llm.tables import read_table

TOP = 10
K1, B = 1.2, 0.75
#: Queries that are searched in one pass over the documents, and their distinct words
#: in all; more go in turn.
QUERIES = 16_000
QUERY_WORDS = 8_000_000
#: Query texts that are read at once.
READ = 500
#: Postings of the most frequent query words are kept as a matrix, the others as lists.
FREQUENT = 512
#: Documents in a block of the index.
BLOCK = 64
#: Scores are kept to this many places, so that equal texts have equal scores.
PLACES = 9
ROUNDING = 1e-6
#: Scores are first computed in single precision; this is more than the share they may be off by.
SLACK = 2e-4
WORD_BYTES = byte_table([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])
LOWER = lower_table()


class Queries(NamedTuple):
    """Queries by word: ``weights`` holds the inverse document frequencies.

    Words stand in ``words`` in order of hash; ``order`` numbers them from the
    most frequent on. Query numbers of word i lie in ``queries`` from
    ``firsts[i]`` up to ``firsts[i + 1]``.
    """

    ids: np.ndarray
    words: np.ndarray
    queries: np.ndarray
    firsts: np.ndarray
    weights: np.ndarray
    order: np.ndarray
    mean_length: float


def _counts(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, word hash) pairs with their counts, and each text's length in words."""
    lowered = LOWER[data]
    starts, stops, first = word_spans(lowered, ends, WORD_BYTES)
    hashes = Fingerprints(lowered).of(starts, stops)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[: len(text)])
    return text[new], hashes[new], np.diff(np.append(new, len(text))), np.diff(first)


def _places(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among ``words``, and where."""
    at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    known = np.flatnonzero(words[at] == hashes) if len(words) else np.zeros(0, np.int64)
    return known, at[known]


def _query_words(rows: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (position in ``rows``, word hash) pairs."""
    texts = [text.encode() for _, text in rows]
    ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return _counts(np.frombuffer(b"".join(texts), np.uint8), ends)[:2]


def _by_word(ids: list[int], query: np.ndarray, hashes: np.ndarray) -> Queries:
    words, place = np.unique(hashes, return_inverse=True)
    order = np.argsort(place.ravel(), kind="stable")
    firsts = np.searchsorted(place.ravel()[order], np.arange(len(words) + 1))
    none = np.zeros(0)
    return Queries(np.array(ids), words, query[order], firsts, none, none, 1.0)


def _read_queries(rows: list[tuple[int, str]]) -> Queries:
    return _by_word([i for i, _ in rows], *_query_words(rows))


def _query_blocks(rows: Iterator[tuple[int, str]], at_once: int) -> Iterator[Queries]:
    """Queries in blocks of up to ``at_once``. Only a few of their texts are held at a time."""
    ids, parts, size = [], [], 0
    while some := list(islice(rows, min(READ, at_once - len(ids)))):
        query, hashes = _query_words(some)
        parts.append((query + len(ids), hashes))
        ids += [i for i, _ in some]
        size += len(query)
        if len(ids) == at_once or size >= QUERY_WORDS:
            yield _by_word(ids, *map(np.concatenate, zip(*parts, strict=True)))
            ids, parts, size = [], [], 0
    if ids:
        yield _by_word(ids, *map(np.concatenate, zip(*parts, strict=True)))


def _with_statistics(docs: DataFrame, queries: Queries) -> Queries:
    """Count over all documents how many hold each query word, and their mean length."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts, length = np.zeros(len(shared.value), np.int64), 0, 0
        for part in text_slices(batches, "text"):
            _, hashes, _, lengths = _counts(part.data, part.ends)
            found += np.bincount(_places(shared.value, hashes)[1], minlength=len(found))
            texts, length = texts + len(lengths), length + int(lengths.sum())
        some = np.flatnonzero(found)
        # Two more rows carry the number of documents and of words.
        word, n = np.concatenate([some, [-1, -2]]), np.concatenate([found[some], [texts, length]])
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    totals = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = dict(zip(totals["word"], totals["n"], strict=True))
    frequency = np.zeros(len(queries.words))
    known = totals[totals["word"] >= 0]
    frequency[known["word"].to_numpy()] = known["n"]
    texts = max(1, n.get(-1, 0))
    weights = np.log1p((texts - frequency + 0.5) / (frequency + 0.5))
    order = np.empty(len(frequency), np.int64)
    order[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
    return queries._replace(weights=weights, order=order, mean_length=max(1.0, n.get(-2, 0) / texts))


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` documents of each query; ties go to the smaller id."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = np.searchsorted(query, query)
    use = np.arange(len(query)) - first < top
    return query[use], doc[use], score[use]


class Index(NamedTuple):
    """An inverted index of some documents, for the words of the queries.

    Documents that share their most telling frequent word stand together, in
    blocks of ``BLOCK``. ``frequent`` holds the values of frequent words by
    document. Posting i says that the document ``docs[i]`` holds the rare word
    ``words[i]`` with ``values[i]``; those of block b start at ``firsts[b]``.
    """

    ids: np.ndarray
    frequent: np.ndarray
    docs: np.ndarray
    words: np.ndarray
    values: np.ndarray
    firsts: np.ndarray


def _index(ids: np.ndarray, data: np.ndarray, ends: np.ndarray, q: Queries, frequent: int) -> Index:
    text, hashes, times, lengths = _counts(data, ends)
    known, word = _places(q.words, hashes)
    text, times = text[known], times[known]
    value = times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[text] / q.mean_length))
    often = q.order[word] < frequent
    dense = np.zeros((len(ids), frequent))
    dense[text[often], q.order[word[often]]] = value[often]
    together = np.argsort(dense.argmax(axis=1), kind="stable") if frequent else np.arange(len(ids))
    dense[text[often], q.order[word[often]]] *= q.weights[word[often]]
    place = np.empty(len(ids), np.int64)
    place[together] = np.arange(len(ids))
    doc, word, value = place[text[~often]], word[~often], value[~often] * q.weights[word[~often]]
    order = np.lexsort((word, doc // BLOCK))
    doc = doc[order]
    firsts = np.searchsorted(doc // BLOCK, np.arange(-(-len(ids) // BLOCK) + 1))
    return Index(ids[together], dense[together], doc, word[order], value[order], firsts)


def _queries_of(words: np.ndarray, q: Queries) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``words`` the queries that hold it: (position in ``words``, query)."""
    size = q.firsts[words + 1] - q.firsts[words]
    at = np.arange(size.sum()) + np.repeat(q.firsts[words] - (np.cumsum(size) - size), size)
    return np.repeat(np.arange(len(words)), size), q.queries[at]


def _bounds(block: int, index: Index, q: Queries, holds: np.ndarray) -> np.ndarray:
    """For each query a score that no document of the block exceeds: its words' block maxima together."""
    low, high = index.firsts[block : block + 2]
    words = index.words[low:high]
    new = np.flatnonzero(np.diff(words, prepend=-1))
    highest = np.maximum.reduceat(index.values[low:high], new) if len(new) else np.zeros(0)
    word, query = _queries_of(words[new], q)
    frequent = index.frequent[block * BLOCK : (block + 1) * BLOCK].max(axis=0)
    return (holds @ frequent.astype(np.float32) + np.bincount(query, highest[word], len(q.ids))) * (1 + SLACK)


def _rare_scores(block: int, index: Index, q: Queries) -> np.ndarray:
    """What rare words add to the scores: a row for each query, a column for each document of the block."""
    low, high = index.firsts[block : block + 2]
    words, docs = index.words[low:high], len(index.ids[block * BLOCK : (block + 1) * BLOCK])
    size = q.firsts[words + 1] - q.firsts[words]
    at = np.arange(size.sum()) + np.repeat(q.firsts[words] - (np.cumsum(size) - size), size)
    cell = q.queries[at] * docs + np.repeat(index.docs[low:high] - block * BLOCK, size)
    return np.bincount(cell, np.repeat(index.values[low:high], size), len(q.ids) * docs).reshape(-1, docs)


def _scores(
    block: int, open_: np.ndarray, index: Index, q: Queries, holds: np.ndarray, rare: np.ndarray | None = None
) -> np.ndarray:
    """The scores of the block's documents for the queries ``open_``."""
    rare = _rare_scores(block, index, q) if rare is None else rare
    frequent = index.frequent[block * BLOCK : (block + 1) * BLOCK]
    return np.round(frequent @ holds[open_].T.astype(float) + rare[open_].T, PLACES)


def _candidates(
    block: int, open_: np.ndarray, highest: np.ndarray, index: Index, q: Queries, holds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of the block that may be among the best of the queries ``open_``: (query, document, score).

    ``highest`` has a row with the best scores so far for each query, the least of them
    first; the block's are added. Scores are computed in single precision first, and
    exactly only for queries for which a document may reach that least one.
    """
    rare = _rare_scores(block, index, q)
    frequent = index.frequent[block * BLOCK : (block + 1) * BLOCK].astype(np.float32)
    held = np.flatnonzero(frequent.any(axis=0))
    rough = (holds[open_].take(held, axis=1) @ frequent[:, held].T + rare[open_]).max(axis=1)
    some = open_[rough * (1 + SLACK) >= highest[open_, 0] - ROUNDING]
    scores = _scores(block, some, index, q, holds, rare)
    doc, k = np.nonzero((scores > 0) & (scores >= highest[some, 0]))
    top = highest.shape[1]
    highest[some] = np.partition(np.concatenate([highest[some], scores.T], axis=1), -top, axis=1)[:, -top:]
    return some[k], index.ids[block * BLOCK + doc], scores[doc, k]


def _search(shared, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q: Queries = shared.value
        count, frequent = len(q.ids), min(FREQUENT, len(q.words))
        holds = np.zeros((count, frequent), np.float32)
        word = np.repeat(np.arange(len(q.words)), np.diff(q.firsts))
        often = q.order[word] < frequent
        holds[q.queries[often], q.order[word[often]]] = 1
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        highest = np.zeros((count, top))
        for part in text_slices(batches, "text"):
            index = _index(part.rows.column("id").to_numpy(), part.data, part.ends, q, frequent)
            for block in range(len(index.firsts) - 1):
                bound = _bounds(block, index, q, holds)
                open_ = np.flatnonzero((bound > 0) & (bound >= highest[:, 0] - ROUNDING))
                if len(open_):
                    found.append(_candidates(block, open_, highest, index, q, holds))
            if sum(len(query) for query, _, _ in found) > 4 * count * top:
                found = [_best(*map(np.concatenate, zip(*found, strict=True)), top)]
        best = _best(*map(np.concatenate, zip(*found, strict=True)), top)
        arrays = [pa.array(q.ids[best[0]], pa.int64()), pa.array(best[1], pa.int64()), pa.array(best[2], pa.float64())]
        yield pa.RecordBatch.from_arrays(arrays, ["query_id", "doc_id", "score"])

    return search


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, at_once: int = QUERIES) -> DataFrame:
    """The ``top`` documents for each query by BM25: (query_id, rank, doc_id, score).

    ``docs`` has (doc_id, text), ``queries`` (query_id, text). Every shard of
    documents gets an inverted index and is searched on its own with the word
    statistics of all documents, and the shards' best are merged, so the result is
    exact. The index knows each word's largest value in a block of documents.
    Where a query's largest values together can't reach its best documents so
    far, the block is skipped for it without scoring any document.

    A word counts once in a query, whatever its case. Documents without a common
    word aren't listed, so NULL and blank texts find nothing and are not found.
    Ties go to the smaller id. Repeated
    documents are listed one by one. Queries go in blocks of up to ``at_once``, each of
    which takes two passes over the documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = docs.sparkSession.createDataFrame([], "query_id long, doc_id long, score double")
    usable = queries.select(F.col("query_id").cast("long"), "text").dropna()
    for block in _query_blocks(usable.toLocalIterator(), at_once):
        shared = docs.sparkSession.sparkContext.broadcast(_with_statistics(rows, block))
        found = found.union(rows.mapInArrow(_search(shared, top), found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")


def search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like every hundredth document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return search_documents(docs, docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))
