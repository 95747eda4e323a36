"""The similarity join against a plain comparison of all pairs, on rows made up here."""

import random
import re

import numpy as np
import pytest

from tidemark.llm import near_duplicates, similarity_join

SCHEMA = "doc_id long, text string, size int"


def shingles(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()


def brute_force(rows, words, percent):
    """Per row: set size and the least key in reach; rows are told apart by position."""
    sets = [shingles(text, words) for _, text, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (key, _, _), g in zip(rows, group, strict=True):
        if key is not None:
            least[g] = min(key, least.get(g, key))
    return sorted(((key, len(s), least.get(g)) for (key, _, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def edited(rng, text, share):
    words = text.split()
    for k in range(len(words)):
        if rng.random() < share:
            words[k] = f"new{rng.randrange(9999)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of 1 to 900 words with copies that differ by 0 to 12 % of their words."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 5, 12, 20, 40, 90, 300, 900]))) for _ in range(70)]
    for _ in range(170):
        texts.append(edited(rng, rng.choice(texts[:70]), rng.choice([0, 0.004, 0.01, 0.02, 0.03, 0.05, 0.12])))
    texts += [texts[3].upper(), "one", "ONE", "", None, None, " \n\t", "a " * 800]
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    # A key shared by different texts, keys that are NULL, and a repeated row.
    near = " ".join(words[:200])
    rows += [(500, near, 1), (500, near + " end", 1), (None, near + " stop", 1), (None, "alone " * 3, 1), (500, near, 1)]
    return [rows[i] for i in rng.sample(range(len(rows)), len(rows))]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (2, 80), (1, 60)])
def test_groups_equal_brute_force(spark, rows, words, percent):
    found = similarity_join.join_similar(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, words, percent)


def test_small_blocks_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 2000)
    found = similarity_join.join_similar(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 3, 90)


def test_near_duplicates_with_null_and_shared_keys(spark, rows):
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 80).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 3, 80)


def test_one_of_each_group_is_kept_whatever_its_key(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, 1), (1, "another text under that key", 1), (None, text + " end", 1), (None, "no key", 1), (None, None, 1)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame([*rows, rows[0], rows[3]], SCHEMA)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)


@pytest.mark.parametrize("percent", [60, 80, 90, 95])
def test_similar_sets_share_a_tile(percent):
    rng = np.random.default_rng(3)
    for size in [5, 10, 11, 19, 20, 21, 37, 100, 999, 5000, 60_000]:
        for _ in range(20 if size < 1000 else 2):
            both = np.unique(rng.integers(0, 2**52, 2 * size, dtype=np.uint64))
            apart = int(size * (100 - percent) / 100)
            left = int(rng.integers(0, apart + 1))
            a, b = np.sort(both[: size - left]), np.sort(both[apart - left : size])
            shared, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            if 100 * shared < percent * union or shared == union:
                continue
            first = np.array([0, len(a), len(a) + len(b)])
            owner, tile = similarity_join.tiles(np.concatenate([a, b]), first, percent)
            assert set(tile[owner == 0]) & set(tile[owner == 1])


def test_empty_table(spark):
    assert similarity_join.join_similar(spark.createDataFrame([], SCHEMA)).count() == 0
