"""The audit of sources against plain arithmetic over all terms, on rows made up here."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import divergence

SCHEMA = "text string, lang string, source string, value int, rank int"


def brute_force(rows, least, top):
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = []
    for lang, having in documents.items():
        terms = [t for t, n in having.items() if n >= least]
        own = {source: c for (of, source), c in counts.items() if of == lang}
        every = sum(own.values(), collections.Counter())

        def shares(c):
            total = sum(c[t] for t in terms)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(terms)) for t in terms}

        of_lang = shares(every)
        for source, c in own.items():
            p = shares(c)
            values = [
                (other, sum((p[t] - q[t]) ** 2 // q[t] for t in terms)) for other, o in own.items() if other != source for q in [shares(o)]
            ]
            more = [(t, (p[t] - of_lang[t]) ** 2 // of_lang[t]) for t in terms if c[t] and p[t] > of_lang[t]]
            for part, items, last in (("pair", values, None), ("term", more, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(items[:last], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts whose words are as frequent as in real ones, in sources of their own taste."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefghijklmno" for b in ["", "é", "bc", "xyz", "Q", "中"]]
    sources = ["s1", "s1", "s1", "s2", "s3", None, "É"]

    def text(source):
        return " ".join(words[int(len(words) * rng.random() ** (2 + len(source or "")))] for _ in range(rng.randint(0, 60)))

    rows = [(text(s), rng.choice(["en", "en", "fr", None]), s, 1, 1) for s in rng.choices(sources, k=300)]
    return [*rows, rows[0], rows[0], (None, "en", "empty", 1, 1), ("12 34", "xx", "a", 1, 1), ("", "xx", "b", 1, 1), ("a " * 40_000, "fr", "long", 1, 1)]


@pytest.mark.parametrize(("least", "top"), [(3, 200), (1, 5)])
def test_audit_equals_brute_force(spark, rows, least, top):
    found = divergence.audit_sources(spark.createDataFrame(rows, SCHEMA), least, top).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least, top)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_are_compared_in_bounded_steps(monkeypatch):
    """However many bitsets a block has and wherever batches cut it, few are compared at once."""
    rng = np.random.default_rng(3)
    block = np.sort(rng.integers(0, 4, 900))
    group, share, bits = rng.integers(0, 12, 900), rng.integers(2, 10**6, 900), rng.integers(1, 2**62, 900)
    table = pa.table({"block": block, "group": group, "share": share, "none": group + 1, "bits": bits})

    def sums(rows, at_once):
        monkeypatch.setattr(divergence, "PAIRS_AT_ONCE", at_once)
        found = collections.Counter()
        for batch in divergence._shared_terms(iter(table.to_batches(rows))):
            assert batch.num_rows <= 2 * at_once
            for a, b, value in zip(*batch.to_pydict().values(), strict=True):
                found[a, b] += value
        return found

    whole = sums(900, 10**9)
    assert len(whole) == 12 * 11
    assert sums(70, 1000) == whole
