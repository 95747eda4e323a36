"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import lower_table, text_slices
from tidemark.llm.running import shuffle_position
from tidemark.llm.tables import read_table

#: Labelled text that is kept for each language, in bytes, and from how many
#: documents it comes. Of a document with more than TRAINING_DOCUMENT characters, a
#: passage of that length serves as sample.
TRAINING_BYTES = 60_000
TRAINING_DOCUMENTS = 60
TRAINING_DOCUMENT = 8_000
#: Texts are parsed in pieces of this many letters, side by side.
PIECE = 256
#: Bytes of text that are parsed together.
PARSED_BYTES = 2_000_000
UNKNOWN = "und"
_BREAK, _PAD = 0, 1


class LanguageModel(NamedTuple):
    """For each language a transition table over all substrings of its sample.

    ``letters`` gives the column of each byte. An entry of a table is the next
    state's first index, doubled, plus 1 if a new phrase began there.
    """

    languages: list[str]
    letters: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray


def _symbols(data: np.ndarray, letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters as columns, with one break for each run of other characters."""
    symbols = letters[data]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != _BREAK) | (symbols[:-1] != _BREAK)
    counts = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], counts[ends]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring."""
    follow, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and c not in follow[at]:
            follow[at][c] = new
            at = link[at]
        if at < 0:
            continue
        to = follow[at][c]
        if length[to] == length[at] + 1:
            link[new] = to
            continue
        twin = len(follow)
        follow.append(dict(follow[to]))
        link.append(link[to])
        length.append(length[at] + 1)
        link[to] = link[new] = twin
        while at >= 0 and follow[at].get(c) == to:
            follow[at][c] = twin
            at = link[at]
    return follow


def _table(follow: list[dict[int, int]], columns: int) -> np.ndarray:
    table = np.zeros((len(follow), columns), np.int32)
    first = np.zeros(columns, np.int64)
    for c, to in follow[0].items():
        first[c] = to
    table[:] = first * columns * 2 + 1  # no longer match: a phrase starts with this letter
    states = np.repeat(np.arange(len(follow)), [len(f) for f in follow])
    read = np.fromiter((c for f in follow for c in f), np.int64, len(states))
    table[states, read] = np.fromiter((to for f in follow for to in f.values()), np.int64, len(states)) * columns * 2
    table[:, _PAD] = np.arange(len(follow)) * columns * 2
    return table.ravel()


def fit_languages(labelled: DataFrame, seed: int = 3) -> LanguageModel:
    """Build the model from a bounded sample of (doc_id, text, lang) rows.

    The sample holds about ``TRAINING_DOCUMENTS`` documents for each language
    and at most ``TRAINING_BYTES`` of their text. Documents of any length serve;
    of long ones a passage from a random place is taken, since books often begin
    with notices in another language. Rows without text or language are not used.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, TRAINING_DOCUMENTS / count).otherwise(share)
    position = shuffle_position(F.col("doc_id"), seed)
    spare = F.greatest(F.length("text") - TRAINING_DOCUMENT, F.lit(0))
    start = (shuffle_position(F.col("doc_id"), seed + 1) * spare).cast("int") + 1
    passage = F.substring("text", start, TRAINING_DOCUMENT).alias("text")
    rows = usable.filter(position < share).select("lang", position.alias("at"), passage).collect()
    lower = lower_table()
    samples: dict[str, np.ndarray] = {}
    for lang in sorted(counts, key=lambda lang: (-counts[lang], lang)):
        texts = [r["text"].encode() for r in sorted(r for r in rows if r["lang"] == lang)]
        data = lower[np.frombuffer(b" ".join(texts)[:TRAINING_BYTES], np.uint8)]
        if len(data):
            samples[lang] = data
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *samples.values()]))
    seen = seen[((seen >= ord("a")) & (seen <= ord("z"))) | (seen >= 128)]
    letters = np.zeros(256, np.uint8)
    # Bytes that no sample holds share the last column, which no state reads.
    letters[ord("a") : ord("z") + 1] = letters[128:] = len(seen) + 2
    letters[seen] = np.arange(len(seen)) + 2
    letters = letters[lower]
    tables, sizes = [], []
    for data in samples.values():
        symbols, _ = _symbols(data, letters, np.array([0, len(data)]))
        tables.append(_table(suffix_automaton(symbols.tolist()), len(seen) + 3))
        sizes.append(len(symbols))
    return LanguageModel(list(samples), letters, tables, np.log2(np.array(sizes, float) + 1))


def phrase_counts(data: np.ndarray, ends: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each text (row) needs in each language (column).

    A phrase is the longest piece from where the last one ended that occurs in
    the language's sample.
    """
    symbols, ends = _symbols(data, model.letters, ends)
    sizes = np.diff(ends)
    pieces = -(-sizes // PIECE)
    first = np.concatenate([[0], np.cumsum(pieces)])
    padded = np.full(int(first[-1]) * PIECE, _PAD, np.uint8)
    padded[np.arange(len(symbols)) + np.repeat(first[:-1] * PIECE - ends[:-1], sizes)] = symbols
    columns = np.ascontiguousarray(padded.reshape(-1, PIECE).T)
    counts = np.zeros((len(sizes), len(model.tables)))
    for k, table in enumerate(model.tables):
        state = np.zeros(columns.shape[1], np.int32)
        phrases = np.ones(columns.shape[1], np.int32)
        for column in columns:
            state = table[(state >> 1) + column]
            phrases += state & 1
        total = np.concatenate([[0], np.cumsum(phrases)])
        counts[:, k] = total[first[1:]] - total[first[:-1]]
    return counts


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    The text is parsed against each language's sample; the language that needs
    the fewest phrases, weighted by the bits that point into its sample, wins
    (on a tie the one with most labelled documents). ``score`` is the share of bits saved against
    the runner-up, from 0 to 1. NULL texts and texts without a letter get
    ``und`` and 0, as does every text when the model knows no language. Texts
    are read whole; repeated rows and other columns stay as they are.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letter"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = rows.drop("_letter").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in text_slices(batches, text, PARSED_BYTES):
            best = np.full(part.rows.num_rows, len(model.languages))
            score = np.zeros(part.rows.num_rows)
            if model.languages:
                bits = phrase_counts(part.data, part.ends, model) * model.bits
                some = part.rows.column("_letter").to_numpy(zero_copy_only=False)
                best[some] = bits.argmin(axis=1)[some]
                if len(model.languages) > 1:
                    least = np.partition(bits, 1, axis=1)
                    score[some] = 1 - least[some, 0] / np.maximum(least[some, 1], 1)
                else:
                    score[some] = 1.0
            columns = part.rows.columns[:-1]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                [*part.rows.schema.names[:-1], "lang_pred", "score"],
            )

    return rows.mapInArrow(predict, schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """The model of a documents table; a quarter of the documents is held out."""
    return fit_languages(docs.filter(~_held_out()).select("doc_id", "text", "lang"))


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    texts = docs.select("doc_id", "text", _held_out().alias("held_out"))
    return identify_language(texts, fit_on_documents(docs)).select("doc_id", "held_out", "lang_pred", "score")
