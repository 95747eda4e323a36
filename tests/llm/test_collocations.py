"""Collocations against plain counting of all phrases, on rows made up here."""

import collections
import random
import re

import pytest

from tidemark.llm import collocations

SCHEMA = "text string, lang string, n long, score int"


def brute_force(rows, least, top):
    f, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in f.items():
        some = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in some.items():
            inside = (b for q, b in some.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= 80 * a for b in inside):
                continue
            score, _, left, right = min(
                (2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))
            )
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, punctuation, odd white space and foreign letters."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["São", "Paulo", "ß", "x-y", " ", "W1"]
    phrases = ["New York", "new york city", "the quick brown fox", "a a a a", "São Paulo", "of the of the"]

    def text():
        parts = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 80))]
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!"]) for p in parts)

    rows = [(text(), rng.choice(["en", "en", "fr", None, "und", "É"]), 1, 1) for _ in range(500)]
    return [*rows, rows[0], rows[0], ("", "en", 1, 1), (None, "en", 1, 1), ("word " * 30_000, "xx", 1, 1), ("?!", "empty", 1, 1), ("seldom w1 w2 seen", "en", 1, 1)]


@pytest.mark.parametrize(("least", "top"), [(30, 2000), (3, 25)])
def test_collocations_equal_brute_force(spark, rows, least, top):
    found = collocations.find_collocations(spark.createDataFrame(rows, SCHEMA), least=least, top=top).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least, top)


def test_shared_filter_bits_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    found = collocations.find_collocations(spark.createDataFrame(rows, SCHEMA), top=50).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 30, 50)


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
