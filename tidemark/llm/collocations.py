"""Phrases whose words occur together far more often than apart.

Every word leads one window: itself and the words after it, padded with NULL
where its piece of text ends. Only these longest windows are counted; a ROLLUP
sums them into the counts of all shorter phrases, since each phrase is the
beginning of the windows that it leads.

A phrase can't be frequent if a shorter one inside it is rare. So windows are cut
before the first word that would complete a rare phrase, which leaves few
different ones. A bitmap of fixed size tells frequent phrases; where two share a
bit, a window stays longer than needed and no count changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.buffers import Fingerprints, Slice, byte_table, lower_table, mix, text_slices, word_spans
from tidemark.llm.tables import keep, read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one that holds it has this share of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
#: Bits that tell frequent phrases (16 MB); a power of two.
FILTER_BITS = 1 << 27
#: Rare phrases are told apart by so many bits of their hashes; if two share them, their windows stay longer.
HASH_BITS = 40
LOWER = lower_table()
PIECE_BYTES = ~byte_table([(b, b) for b in b".,;:!?"] + [(0x0A, 0x0D)])
WORD_BYTES = PIECE_BYTES & ~byte_table([(0x20, 0x20), (0x09, 0x09)])


class _Words:
    """The words of a slice of texts, and hashes of the phrases that start at each."""

    def __init__(self, part: Slice):
        data = LOWER[part.data]
        starts, stops, first = word_spans(data, part.ends, WORD_BYTES)
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        piece = np.cumsum(~PIECE_BYTES[data])[starts] if len(starts) else starts
        new = np.flatnonzero(np.diff(piece, prepend=-1) | np.diff(self.text, prepend=-1))
        #: Words from each one on to the end of its piece.
        self.left = np.repeat(np.append(new[1:], len(starts)), np.diff(np.append(new, len(starts)))) - np.arange(len(starts))
        self.langs = part.rows.column("lang_hash").to_numpy().view(np.uint64)[self.text]
        self.hashes = Fingerprints(data).of(starts, stops)
        ends = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
        self.strings = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[WORD_BYTES[data]]))

    def phrases(self, length: int) -> np.ndarray:
        """Hashes of language and phrase for every word with ``length`` words left, else 0."""
        at = np.flatnonzero(self.left >= length)
        h = mix(self.langs[at] + np.uint64(length))
        for k in range(length):
            h = mix(h * np.uint64(31) + self.hashes[at + k])
        result = np.zeros(len(self.left), np.uint64)
        result[at] = h
        return result

    def windows(self, bits: np.ndarray, longest: int, known: int) -> np.ndarray:
        """How many words stay in the window that each word leads; 0 if it is rare itself.

        All phrases of up to ``known`` words inside a window pass the filter.
        """
        length = np.zeros(len(self.left), np.int64)
        inside = np.ones(len(self.left), bool)
        for n in range(1, longest + 1):
            inside &= self.left >= n
            if n <= known:
                bit = self.phrases(n) & np.uint64(64 * len(bits) - 1)
                inside &= (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            length[inside] = n
            inside[:-1] &= inside[1:]  # a phrase of one word more holds two of n words
        return length


def _count_phrases(length: int, bits: Broadcast):
    """Occurrences, by hash, of the phrases of ``length`` words that hold no rare phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = _Words(part)
            hashes = words.phrases(length)[words.windows(bits.value, length, length - 1) == length]
            hashes, counts = np.unique(hashes & np.uint64((1 << HASH_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["phrase", "n"])

    return count


def _count_windows(longest: int, bits: Broadcast):
    """The different windows of each slice of texts, their words joined by spaces, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = _Words(part)
            length = words.windows(bits.value, longest, longest)
            following = np.pad(words.hashes, (0, longest))
            h = words.langs
            for k in range(longest):
                h = mix(h * np.uint64(31) + np.where(length > k, following[k : k + len(h)], np.uint64(0)))
            _, at, counts = np.unique(h, return_index=True, return_counts=True)
            columns = [words.strings.take(pa.array(at + k, mask=length[at] <= k)) for k in range(longest)]
            # Arrow leaves out rows in which all parts are NULL.
            joined = pc.binary_join_element_wise(columns[0].fill_null(""), *columns[1:], " ", null_handling="skip")
            langs = part.rows.column("lang").take(pa.array(words.text[at]))
            yield pa.RecordBatch.from_arrays([langs, joined, pa.array(counts)], ["lang", "window", "n"])

    return count


def _frequent_bits(docs: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bitmap with the bits of all phrases of up to ``longest`` words that occur ``least`` times."""
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    for length in range(1, longest + 1):
        shared = docs.sparkSession.sparkContext.broadcast(bits)
        counted = docs.mapInArrow(_count_phrases(length, shared), "phrase long, n long").groupBy("phrase")
        place = F.col("phrase").bitwiseAND(FILTER_BITS - 1)
        bit = F.expr("shiftleft(1L, cast(phrase & 63 as int))")
        slots = counted.agg(F.sum("n").alias("n")).filter(F.col("n") >= least).groupBy(F.shiftright(place, 6).alias("slot"))
        found = slots.agg(F.bit_or(bit).alias("bits")).toArrow()  # no more rows than the bitmap has numbers
        bits[found.column("slot").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
        shared.destroy()
    return bits


def count_frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times, as (lang, words, f).

    The row without words holds the number of all words of the language.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    texts = texts.withColumn("lang_hash", F.xxhash64("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_bits(texts, longest, least))
    windows = texts.mapInArrow(_count_windows(longest, shared), "lang string, window string, n long")
    windows = keep(windows.groupBy("lang", "window").agg(F.sum("n").alias("n")), "windows")
    shared.destroy()
    # One column per word, padded with NULL; the window of a rare word is empty.
    words = F.split(F.nullif("window", F.lit("")), " ")
    names = [f"w{k + 1}" for k in range(longest)]
    windows = windows.select("lang", *(F.get(words, F.lit(k)).alias(w) for k, w in enumerate(names)), "n")
    summed = windows.rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
    # The ids of a ROLLUP have one bit for each column that it sums over.
    length = longest - F.bit_count("summed")
    words = F.array_compact(F.array(*names))
    phrases = summed.select("lang", words.alias("words"), "f", length.alias("length"))
    frequent = (F.col("f") >= least) | (F.col("length") == 0)
    return phrases.filter((F.size("words") == F.col("length")) & frequent).drop("length")


def _joined(words: Column) -> Column:
    return F.concat_ws(" ", words)


def find_collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur most rarely without each other.

    Words stand between spaces and tabs, and phrases inside pieces of text that
    punctuation and line ends bound; A-Z count as lower case. Candidates have 2
    to ``longest`` words and occur ``a >= least`` times. Each is cut in two where
    that gives the lowest score ``2,000,000 * a / (l + r)``, rounded down, with
    ``l`` and ``r`` the occurrences of the two parts; of equal scores the first
    cut counts. A candidate inside a longer one with at least
    ``absorbed_percent`` of its occurrences is left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score, by score, ``a`` and phrase. A NULL language is ``und``; NULL and
    empty texts have no words. Repeated rows count each time. An empty table
    gives an empty result. Other columns are not read.
    """
    phrases = keep(count_frequent_phrases(docs, longest, least), "phrases")
    counts = phrases.filter(F.size("words") > 0).select("lang", _joined(F.col("words")).alias("part"), "f")
    totals = phrases.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    candidates = phrases.filter(F.size("words") > 1).withColumn("phrase", _joined(F.col("words")))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang",
        "phrase",
        "k",
        F.col("f").alias("a"),
        _joined(F.slice("words", 1, F.col("k"))).alias("left"),
        _joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right"),
    )
    parts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    worst = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words"))))
    inner = inner.filter(F.col("length") < F.size("words"))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    inner = inner.select("lang", _joined(F.slice("words", F.col("at"), F.col("length"))).alias("phrase"), "f")
    longer = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    exact = "decimal(20, 0)"
    absorbed = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * absorbed_percent

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        worst.join(longer, ["lang", "phrase"], "left")
        .filter(~F.coalesce(absorbed, F.lit(False)))
        .select("lang", "phrase", "a", "cut.*")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases that stand out most in each language's documents."""
    return find_collocations(read_table(spark, tables_dir, "documents"))
