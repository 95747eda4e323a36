"""Score texts for toxicity with a subsequence-kernel support vector machine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.buffers import Fingerprints, byte_table, lower_table, text_slices, word_spans
from tidemark.llm.running import shuffle_position
from tidemark.llm.tables import read_table

#: Labelled texts of each class to learn from. Of a text with more than
#: SAMPLE_CHARACTERS, SAMPLE_PASSAGES passages from its whole length serve.
SAMPLE_TEXTS = 2_500
SAMPLE_CHARACTERS = 20_000
SAMPLE_PASSAGES = 10
#: The most telling words; more are added for toxic texts that hold none of them.
LANDMARKS = 64
#: Bytes of text that are scored at once with so many landmarks.
SLICE = 1_000_000
#: Words unlike every landmark that a task remembers at most.
UNLIKE = 2**19
#: A letter that is skipped inside a subsequence costs this factor.
DECAY = 0.5
#: Subsequences of three letters, by the distances between them.
STEPS = [(i, j) for i in (1, 2, 3) for j in (1, 2, 3) if i + j <= 4]
WEIGHTS = [DECAY ** (i + j - 2) for i, j in STEPS]
#: Words less similar than this to every landmark count as unlike all of them.
SIMILAR = 0.5
WORD_BYTES = ~byte_table([(0x20, 0x20), (0x09, 0x0D)])
UNSPACED_AFTER_E1 = byte_table([(0x80, 0x82), (0x9E, 0x9F)])


def _symbol_table() -> np.ndarray:
    """Letters as 1 to 26, bytes beyond ASCII as 27 to 58, white space as 0, the rest as 63."""
    table = np.full(256, 63, np.int32)
    table[~WORD_BYTES] = 0
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[128:] = 27 + (np.arange(128) & 31)
    return table[lower_table()]


SYMBOLS = _symbol_table()


class ToxicityModel(NamedTuple):
    """``rows`` maps a subsequence to its row in ``landmarks`` (0: in no landmark)."""

    rows: np.ndarray
    landmarks: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray


def _with_pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write scripts without spaces as overlapping pairs of characters.

    These are Chinese characters, kana and the scripts of Southeast Asia and
    Tibet; each of their characters has three bytes here.
    """
    after = np.append(data[1:], 0)[: len(data)]
    unspaced = (data >= 0xE3) & (data <= 0xE9)
    unspaced |= (data == 0xE0) & (after >= 0xB8)
    unspaced |= (data == 0xE1) & UNSPACED_AFTER_E1[after]
    leads = np.flatnonzero(unspaced)
    if not len(leads):
        return data, ends
    follows = np.append(unspaced, np.zeros(3, bool))
    follows[ends] = False  # the next text's first character
    counts = np.ones(len(data), np.int64)
    counts[leads], counts[leads + 1], counts[leads + 2] = 8, 0, 0
    at = np.concatenate([[0], np.cumsum(counts)])
    written = np.repeat(data, counts)
    pairs = np.full((len(leads), 8), 32, np.uint8)
    pairs[:, 1:4] = data[leads[:, None] + np.arange(3)]
    joined = follows[leads + 3]
    pairs[joined, 4:7] = data[leads[joined, None] + np.arange(3, 6)]
    written[at[leads][:, None] + np.arange(8)] = pairs
    return written, at[ends]


def _padded(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols with white space around each text; word spans and each text's first word."""
    spaced = np.full(len(data) + len(ends) + 4, 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, len(ends)), np.diff(ends))] = data
    at = ends + np.arange(len(ends))
    starts, stops, first = word_spans(spaced, np.append(at, len(spaced)), WORD_BYTES)
    return SYMBOLS[spaced], starts, stops, first[:-1]


def _subsequences(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each spacing its weight, the words' numbers and the subsequences' codes.

    A word is read with the white space before and after it, so that its start
    and end count as letters.
    """
    size = stops - starts + 2
    for (i, j), weight in zip(STEPS, WEIGHTS, strict=True):
        count = np.maximum(size - i - j, 0)
        word = np.repeat(np.arange(len(starts)), count)
        at = np.arange(len(word)) + np.repeat(starts - 1 - (np.cumsum(count) - count), count)
        yield weight, word, (symbols[at] << 12) | (symbols[at + i] << 6) | symbols[at + i + j]


def _norms(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    size = stops - starts + 2
    square = sum(w * w * np.maximum(size - i - j, 0) for (i, j), w in zip(STEPS, WEIGHTS, strict=True))
    return np.sqrt(np.maximum(square, 1e-9))


def similarities(
    data: np.ndarray, ends: np.ndarray, model: ToxicityModel, unlike: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel values of words with the landmarks: (text of the word, values), and words in each text.

    Only words that reach ``SIMILAR`` are listed. ``unlike`` holds hashes of words that are
    known not to, each at its place by ``% len(unlike)``; they aren't compared again, and new ones are added.
    """
    symbols, starts, stops, first = _padded(*_with_pieces(data, ends))
    hashes = Fingerprints(symbols.astype(np.uint8)).of(starts, stops)
    left = np.flatnonzero(unlike[hashes % np.uint64(len(unlike))] != hashes)
    # Frequent words are compared once.
    hashes, one, same = np.unique(hashes[left], return_index=True, return_inverse=True)
    starts, stops = starts[left[one]], stops[left[one]]
    norms = _norms(starts, stops)
    most = model.landmarks.max(axis=1)[model.rows]
    bound = np.zeros(len(starts))
    for weight, word, code in _subsequences(symbols, starts, stops):
        bound += weight * np.bincount(word, most[code], len(starts))
    near = np.flatnonzero(bound >= SIMILAR * norms)
    values = np.zeros((len(near), model.landmarks.shape[1]), np.float32)
    for weight, word, code in _subsequences(symbols, starts[near], stops[near]):
        rows = model.rows[code]
        word, rows = word[rows > 0], rows[rows > 0]
        if len(word):
            new = np.flatnonzero(np.diff(word, prepend=-1))
            values[word[new]] += weight * np.add.reduceat(model.landmarks[rows], new, axis=0)
    values = np.minimum(values / norms[near, None], 1)
    values[values < SIMILAR] = 0
    found = values.any(axis=1)
    place = np.full(len(one), -1)
    place[near[found]] = np.arange(found.sum())
    far = hashes[place < 0]
    unlike[far % np.uint64(len(unlike))] = far
    place = place[same.ravel()]
    words = np.flatnonzero(place >= 0)
    return np.searchsorted(first, left[words], "right") - 1, values[found][place[words]], np.diff(first)


def no_words() -> np.ndarray:
    """Room for the hashes of words that are unlike every landmark."""
    return np.zeros(UNLIKE, np.uint64)


def features(data: np.ndarray, ends: np.ndarray, model: ToxicityModel, unlike: np.ndarray | None = None) -> np.ndarray:
    """Each text's place in the landmarks' space: by its most similar words and by their share.

    Calls with one model are faster if they share ``unlike``, which starts as ``no_words()``.
    """
    text, values, words = similarities(data, ends, model, no_words() if unlike is None else unlike)
    best = np.zeros((len(ends) - 1, values.shape[1]), np.float32)
    total = np.zeros_like(best)
    if len(text):
        new = np.flatnonzero(np.diff(text, prepend=-1))
        best[text[new]] = np.maximum.reduceat(values, new, axis=0)
        total[text[new]] = np.add.reduceat(values, new, axis=0)
    share = np.sqrt(total / np.maximum(words, 20)[:, None]) * 3
    return np.concatenate([best @ model.whiten, share @ model.whiten, np.ones((len(best), 1))], axis=1)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def _landmark_words(texts: list[bytes], toxic: np.ndarray) -> list[bytes]:
    """Words that are more frequent in toxic texts than chance explains.

    The most telling ones come first. Then every toxic text without any of them
    adds its own most telling word, if it has one that clean texts hold less often.
    """
    counts = (Counter(), Counter())
    held = []
    for text, label in zip(texts, toxic, strict=True):
        spaced = _with_pieces(*_joined([text]))[0].tobytes()
        words = {w.strip(b".,;:!?|\"'") for w in spaced.lower().split()} - {b""}
        counts[int(label)].update(words)
        if label:
            held.append(words)
    n = np.array([max(1, (toxic == 0).sum()), max(1, (toxic == 1).sum())])

    def excess(word: bytes) -> float:
        clean, bad = counts[0][word] / n[0], counts[1][word] / n[1]
        return (bad - clean) / np.sqrt((bad + clean + 2 / n.sum()) / n.min())

    value = {w: excess(w) for w in counts[1]}
    telling = sorted((w for w, v in value.items() if v > 0), key=lambda w: (-value[w], w))
    chosen = dict.fromkeys([w for w in telling if counts[1][w] >= 3][:LANDMARKS])
    rank = {w: i for i, w in enumerate(telling)}
    missed = [min((w for w in words if w in rank), key=rank.get, default=None) for words in held if words.isdisjoint(chosen)]
    return list(chosen | dict.fromkeys(sorted({w for w in missed if w is not None}, key=rank.get)))


def fit_toxicity(texts: list[bytes], labels: list[int]) -> ToxicityModel | float:
    """Learn from labelled texts (1: toxic); without both labels, the only score there is."""
    toxic = np.array(labels)
    words = _landmark_words(texts, toxic) if len(set(labels)) == 2 else []
    if not words:
        return float(toxic.mean()) if len(toxic) else 0.0
    symbols, starts, stops, _ = _padded(*_joined(words))
    values: dict[int, np.ndarray] = {}
    for weight, word, code in _subsequences(symbols, starts, stops):
        for w, c in zip(word, code, strict=True):
            values.setdefault(int(c), np.zeros(len(words), np.float32))[w] += weight
    rows = np.zeros(2**18, np.int32)
    rows[list(values)] = np.arange(1, len(values) + 1)
    table = np.concatenate([np.zeros((1, len(words)), np.float32), np.array(list(values.values()))])
    table /= np.sqrt((table**2).sum(axis=0))
    # Nystroem: the inverse root of the landmarks' own kernel evens out their overlap.
    scale, axes = np.linalg.eigh(table.T @ table + 0.1 * np.eye(len(words)))
    whiten = (axes / np.sqrt(scale) @ axes.T).astype(np.float32)
    model = ToxicityModel(rows, table, whiten, np.zeros(0))
    unlike = no_words()
    parts = [features(*_joined(texts[i : i + 500]), model, unlike) for i in range(0, len(texts), 500)]
    return model._replace(weights=_fit_svm(np.concatenate(parts).astype(float), np.where(toxic == 1, 1.0, -1.0)))


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 0.3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ weights) < 1
        own = x[inside]
        new = np.linalg.solve(np.eye(len(weights)) + 2 * cost * own.T @ own, 2 * cost * own.T @ y[inside])
        if np.abs(new - weights).max() < 1e-8:
            break
        weights = new if _ < 10 else (new + weights) / 2
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel | float, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to every row.

    Every word of a text is compared with the landmarks by the subsequences of
    three letters they share; skipped letters only lower the value, so insults
    with inserted or missing characters still count. NULL and blank texts get
    the score of a text without any similar word. Texts are read whole; repeated
    rows and other columns stay as they are.
    """
    rows = docs.select(*(c for c in docs.columns if c != "score"))
    if isinstance(model, float):
        return rows.withColumn("score", F.lit(model))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unlike = no_words()
        for part in text_slices(batches, text, SLICE * LANDMARKS // max(LANDMARKS, shared.value.landmarks.shape[1])):
            margin = features(part.data, part.ends, shared.value, unlike) @ shared.value.weights
            scores = pa.array(1 / (1 + np.exp(-3 * np.clip(margin, -50, 50))))
            yield pa.RecordBatch.from_arrays([*part.rows.columns, scores], [*part.rows.schema.names, "score"])

    return rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame, seed: int = 5) -> ToxicityModel | float:
    """Learn from a bounded sample of each class of the given (doc_id, toxic) rows."""
    usable = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_TEXTS / counts.get(1, 1)).otherwise(SAMPLE_TEXTS / counts.get(0, 1))
    chosen = usable.filter(shuffle_position(F.col("doc_id"), seed) < share)
    size = SAMPLE_CHARACTERS // SAMPLE_PASSAGES
    starts = [(F.length("text") * (i / SAMPLE_PASSAGES)).cast("int") + 1 for i in range(SAMPLE_PASSAGES)]
    passages = F.concat_ws(" ", *(F.substring("text", start, size) for start in starts))
    sample = F.when(F.length("text") <= SAMPLE_CHARACTERS, F.col("text")).otherwise(passages).alias("text")
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", sample).collect())
    return fit_toxicity([r["text"].encode() for r in rows], [int(r["toxic"]) for r in rows])


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~_held_out())
    scored = score_toxicity(docs.withColumn("held_out", _held_out()), fit_on_labels(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
