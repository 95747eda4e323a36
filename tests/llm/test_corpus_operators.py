"""Corpus operators against plain brute-force versions, on rows made up here.

The rows hold what raw corpora hold: NULL and empty texts, very long ones,
exact and near copies, and repeated rows.
"""

import collections
import hashlib
import itertools
import math
import random
import re
import tracemalloc
import types
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    contamination,
    language,
    licences,
    mixing,
    near_duplicates,
    repeats,
    search,
    sharding,
    toxicity,
    urls,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def invented_rows():
    """Documents of made-up words; ``score`` clashes with a result column."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8))) for _ in range(400)] + ["Éa", "ß", "x-y", "!!"]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 300))) for _ in range(60)]
    texts += [texts[3]] * 8 + [texts[5] + " tail", texts[5].upper(), "a " * 900, "one", "one", "ONE", "", None, None, " \n\t"]
    for i in range(12):  # near copies of one text
        copy = texts[7].split()
        for _ in range(max(1, len(copy) * i // 100)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[9] + " " + texts[10] * 40, "start " + texts[11] + texts[12]]
    return [
        (i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "a", "b", "c", None]), len(t or ""), 1)
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def rows():
    return invented_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_shards_have_equal_counts_and_the_mixture_of_the_whole(docs, rows):
    placed = sharding.shard_documents(docs, shards=4).collect()
    assert sorted(r["doc_id"] for r in placed) == [r[0] for r in rows]
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert sorted(slots) == [0, 1, 2, 3] and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in ("a", "b", None):
        counts = collections.Counter(r["shard"] for r in placed if r["source"] == source)
        assert max(counts.values()) - min(counts[k] for k in slots) <= 2


def test_targets_share_the_budget_and_stop_at_three_copies(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 400), (None, 90)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets["b"] == pytest.approx(30) and sum(targets.values()) == pytest.approx(1500)
    assert targets[None] == pytest.approx(270)  # fourth in order, so weight 1, capped as well
    assert targets["c"] / targets["a"] == pytest.approx(3)


def test_mix_comes_near_its_targets_and_repeats(docs, rows):
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    copies = collections.Counter(r["doc_id"] for r in mixed.collect())
    assert copies == collections.Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect())
    assert max(copies.values()) <= 3
    longest, total = max(sizes.values()), sum(sizes.values())
    assert total - longest <= sum(sizes[d] * n for d, n in copies.items()) <= total


def test_contamination_equals_brute_force(spark, docs, rows):
    items = [("q1", " ".join(rows[2][1].split()[5:40])), ("q2", "one"), ("q10", rows[7][1]), ("q3", None), ("q2", "one"), ("q4", "?")]
    windows = collections.defaultdict(set)
    for name, text in items:
        words = WORD.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (5_000_000, 20):
        for r in contamination.find_contamination(docs, benchmark, block_words=block).collect():
            words, hit, names = WORD.findall(lower(r["text"])), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        names |= owners
            assert r["n_words"] == len(words) and r["items"] == sorted(names)
            assert {k for m in r["matches"] for k in range(m["start"], m["end"])} == hit
    clean = contamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < len(rows)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_groups_equal_brute_force(docs, rows, words):
    sets, group = {}, {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        group[i] = i
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicates.group_near_duplicates(docs, words=words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(near_duplicates.group_near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    assert sorted(near_duplicates.group_near_duplicates(docs).collect()) == whole


def test_repeated_passages_equal_brute_force(docs, rows):
    length = 100
    data = {i: (text or "").encode() for i, text, *_ in rows}
    counts = collections.Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    for r in repeats.remove_repeats(docs, length=length, piece=40).collect():
        b = data[r["doc_id"]]
        gone = set()
        for k in range(len(b) - length + 1):
            if counts[b[k : k + length]] > 1:
                gone.update(range(k, k + length))
        assert {k for run in r["removed"] for k in range(run["start"], run["end"])} == gone
        assert hashlib.sha256(r["kept"]).digest() == hashlib.sha256(bytes(x for k, x in enumerate(b) if k not in gone)).digest()


def test_search_equals_brute_force(docs, rows, monkeypatch):
    counts = {i: collections.Counter(WORD.findall(lower(text))) for i, text, *_ in rows}
    holding = collections.Counter(w for c in counts.values() for w in c)
    n, mean = len(rows), sum(sum(c.values()) for c in counts.values()) / len(rows)
    queries = docs.filter("doc_id % 10 = 0").select(F.col("doc_id").alias("query_id"), "text")
    want = {}
    for q in range(0, n, 10):
        scores = []
        for i, c in counts.items():
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            idf = {w: math.log1p((n - holding[w] + 0.5) / (holding[w] + 0.5)) for w in counts[q] if w in c}
            if idf:
                scores.append((-round(sum(x * c[w] * 2.2 / (c[w] + norm) for w, x in idf.items()), 9), i))
        for rank, (score, i) in enumerate(sorted(scores)[:5], 1):
            want[q, rank] = i, pytest.approx(-score)
    for at_once, frequent, block in ((4000, 1024, 64), (3, 20, 4), (4000, 0, 1)):
        monkeypatch.setattr(search, "FREQUENT", frequent)
        monkeypatch.setattr(search, "BLOCK", block)
        found = search.search_documents(docs, queries, top=5, at_once=at_once).collect()
        assert {(r["query_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == want
        assert len(found) == len(want)


def test_blocks_that_cannot_win_are_not_scored():
    texts = [f"{'red green blue' if i < 200 else 'uno dos tres'} w{i}" for i in range(400)]
    ends = np.cumsum([0] + [len(t) for t in texts])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    queries = search._read_queries([(0, "red green blue"), (1, "w399")])
    queries = queries._replace(weights=np.ones(len(queries.words)), order=np.arange(len(queries.words)), mean_length=4.0)
    for frequent in (0, 4):
        index = search._index(np.arange(400), data, ends, queries, frequent)
        holds = np.zeros((2, frequent))
        word = np.repeat(np.arange(4), np.diff(queries.firsts))
        if frequent:
            holds[queries.queries, word] = 1
        bounds = np.array([search._bounds(b, index, queries, holds) for b in range(7)])
        every = [search._scores(b, np.arange(2), index, queries, holds).max(axis=0) for b in range(7)]
        assert np.all(bounds >= np.array(every) - 1e-9)
        assert (bounds[:, 0] == 0).sum() >= 3 and (bounds[:, 1] > 0).sum() == 1


def test_few_pairs_get_exact_scores_and_all_queries_go_in_one_pass(monkeypatch):
    rng = np.random.default_rng(3)
    texts = [(i, " ".join(f"w{w}" for w in rng.zipf(1.3, 60) % 5_000)) for i in range(2_000)]
    (queries,) = search._query_blocks(iter(texts * 5), search.QUERIES)
    assert len(queries.ids) == 10_000
    assert [len(q.ids) for q in search._query_blocks(iter(texts), 800)] == [800, 800, 400]
    queries = search._read_queries(texts[:200])
    count = len(queries.words)
    queries = queries._replace(weights=np.ones(count), order=np.argsort(np.argsort(-np.diff(queries.firsts))), mean_length=60.0)
    exact, scores = [], search._scores

    def counted(*args):
        exact.append(scores(*args))
        return exact[-1]

    monkeypatch.setattr(search, "_scores", counted)
    monkeypatch.setattr(search, "BLOCK", 4)
    batch = pa.RecordBatch.from_pylist([{"id": i, "text": text} for i, text in texts])
    (found,) = search._search(types.SimpleNamespace(value=queries), 10)(iter([batch]))
    assert found.num_rows == 2_000
    assert sum(s.size for s in exact) < 200 * 2_000 / 4


def test_items_that_share_a_passage_are_listed_once_per_text():
    shared = " ".join(f"word{i}" for i in range(20))
    items = [(f"i{i:04}", f"{shared} own{i}") for i in range(4_000)] + [("alone", "another text that has just about ten words in it")]
    windows = contamination.item_windows(items)
    # All eleven windows of the passage occur in the same items.
    assert len(np.unique(windows.alike)) == 4_002
    text = ((shared + " . ") * 300).encode()
    hashes, first = contamination._hashed_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    tracemalloc.start()
    _, found = contamination._matches(hashes, first, windows)
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()
    assert found.to_pylist() == [[name for name, _ in items[:4_000]]]


def test_language_of_held_out_texts(spark):
    # Two made-up languages with the same letters in other proportions.
    rng = random.Random(1)
    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["lich", "ung", "der", "sch"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))

    labelled = [(i, text(lang, 80), lang) for i in range(40) for lang in parts] + [(99, None, "aa"), (98, "x", None)]
    model = language.fit_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    held_out = [(text(lang, n), lang) for lang in parts for n in (8, 50, 9000)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    found = language.identify_language(spark.createDataFrame(held_out, "text string, lang string"), model).collect()
    assert [r["lang_pred"] for r in found] == [r["lang"] for r in found]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_languages_of_long_texts_only_are_learned(spark):
    long = {"aa": "kora mita sulo " * 2_000, "bb": "wexy zupf quhj " * 2_000}
    labelled = [(i, text, lang) for i in range(3) for lang, text in long.items()] + [(9, "bdeg bdog gedb " * 20, "cc")]
    model = language.fit_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([("mita kora sulo", "aa"), ("zupf wexy quhj", "bb"), ("bdog bdeg", "cc")], "text string, lang string")
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    assert all(r["lang_pred"] == r["lang"] for r in language.identify_language(texts, model).collect())


def test_toxicity_finds_insults_with_inserted_characters():
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioudlmnrst", k=6)) for _ in range(300)]

    def text(*more):
        chosen = rng.choices(words, k=40) + list(more)
        rng.shuffle(chosen)
        return " ".join(chosen).encode()

    # "blockhead" and "nitwit" stand for the insults that labels mark.
    toxic = [text(rng.choice(["blockhead", "nitwit"])) for _ in range(100)]
    model = toxicity.fit_toxicity(toxic + [text() for _ in range(300)], [1] * 100 + [0] * 300)

    def margin(*texts):
        return toxicity.features(*toxicity._joined(list(texts)), model) @ model.weights

    assert (margin(text("nitwit"), text("block-head"), text("blockheead")) > 0).all()
    assert (margin(text(), text(), b"", b" ") < 0).all()


def test_words_unlike_every_landmark_are_compared_once(monkeypatch):
    words = ["".join(p) for p in itertools.product("aeiou", "lmnr", "dst", "aeo")]
    # "blockhead" stands for the insults that labels mark.
    texts = [" ".join(words[i : i + 30] + ["blockhead"] * (i % 2)).encode() for i in range(150)]
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(150)])
    compared, norms = [], toxicity._norms

    def counted(starts, stops):
        compared.append(len(starts))
        return norms(starts, stops)

    monkeypatch.setattr(toxicity, "_norms", counted)
    unlike = toxicity.no_words()
    first, again = (toxicity.features(*toxicity._joined(texts), model, unlike) for _ in range(2))
    assert compared[0] > 100 and compared[1] < 20
    assert (first == again).all() and (first == toxicity.features(*toxicity._joined(texts), model)).all()


def test_toxicity_learns_insults_of_any_length_and_script(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioudlmnrst", k=6)) for _ in range(300)]
    signs = [chr(c) for c in range(0x4E00, 0x4E00 + 200)]

    def text(more="", n=40):
        return " ".join([*rng.choices(words, k=n), more, *rng.choices(words, k=n)])

    def run(more=""):
        return "".join([*rng.choices(signs, k=30), more, *rng.choices(signs, k=30)])

    # "zwk" and two signs stand for insults; all texts are made up for the test.
    insult = "\u9f98\u9f99"
    toxic = [text("zwk") for _ in range(60)] + [run(insult) for _ in range(60)]
    clean = [text() for _ in range(150)] + [run() for _ in range(150)]
    model = toxicity.fit_toxicity([t.encode() for t in toxic + clean], [1] * 120 + [0] * 300)

    def margin(*texts):
        return toxicity.features(*toxicity._joined([t.encode() for t in texts]), model) @ model.weights

    assert (margin(text("zwk"), run(insult)) > 0).all()
    assert (margin(text(), run()) < 0).all()

    long = [(i, text(" ".join(["zwk"] * 900), 1_500), 1) for i in range(20)] + [(20 + i, text(n=1_500), 0) for i in range(20)]
    docs = spark.createDataFrame(long, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, docs)).collect()
    assert all((r["score"] > 0.5) == (r["toxic"] == 1) for r in scores)


def test_every_toxic_text_has_a_landmark():
    insults = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnr"]
    texts = [f"some words {w} here".encode() for w in insults for _ in range(3)] + [b"some words here"] * 300
    toxic = np.array([1] * 300 + [0] * 300)
    assert {w.encode() for w in insults} <= set(toxicity._landmark_words(texts, toxic))


def test_rules_and_trees_judge_urls(spark):
    rng = random.Random(3)
    names = [f"{rng.choice(['shop', 'news', 'win-9-bets'])}.x{i}" for i in range(300)]
    pages = [(i, f"https://{n}.{rng.choice(['com', 'org'])}/en/{i}") for i, n in enumerate(names)]
    pages += [(900, None), (901, "no address"), (902, "http://A.Example.com/en/1?x#y"), (903, "s://www.example.com/en/"), (904, "s://a.net")]
    found = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert len(found) == len(pages) and {r["verdict"] for r in found.values()} <= {"allow", "block"}
    assert found[902][1:] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[903][1:] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[904][1:4] == ("a.net", "", None) and found[900][1:4] == found[901][1:4] == ("", "", None)


def test_trees_judge_urls_by_their_form(spark):
    rng = random.Random(5)
    # Made-up hosts: those under a "bad" name carry digits and queries, wherever they are.
    rules = [urls.Rule("allow", "good.com", "/"), urls.Rule("block", "bad.com", "/"), urls.Rule("block", "net", "/es/")]

    def plain(end):
        return f"https://{''.join(rng.choices('aeiklmnorst', k=8))}.{end}"

    def spam(end):
        return f"https://{rng.randrange(10**9)}-{rng.randrange(10**6)}.{end}?a={rng.random()}&b={rng.random()}&c=1"

    pages = [plain("good.com/en/page") for _ in range(200)]
    pages += [spam("bad.com/en/page") for _ in range(200)]
    pages += [plain(f"net/{rng.choice(['es', 'en', 'de', 'it'])}/page") for _ in range(200)]
    new = [(plain("com/en/page"), "allow") for _ in range(50)] + [(spam("com/en/page"), "block") for _ in range(50)]
    rows = list(enumerate(pages + [u for u, _ in new]))
    found = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    # A rule about one path of .net says nothing against the others.
    spared = [found[i]["verdict"] for i, url in enumerate(pages) if ".net/" in url and ".net/es/" not in url]
    assert spared.count("allow") >= 0.95 * len(spared)
    judged = [found[len(pages) + i] for i in range(len(new))]
    assert {r["rule"] for r in judged} == {None}
    assert sum(r["verdict"] == verdict for r, (_, verdict) in zip(judged, new)) >= 98


def test_licences_match_whatever_their_layout(spark):
    mit = licences.LICENCES["MIT"][0]
    texts = [
        (1, "Copyright (c) 2020 A. Nobody\n\n" + mit.upper().replace(" ", "\n ")),
        (2, "Some text.\nReleased under the MIT Licence!\nMore."),
        (3, mit + " Except on Sundays."),
        (4, None),
        (5, ""),
    ]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["licence"], r["contained"]) for r in found} == {
        1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, []),
    }


def test_unchanged_licence_files_are_recognised(spark):
    files = {f.stem: f.read_text() for f in (Path(licences.__file__).parent / "licence_texts").glob("*.txt")}
    bsd = files["BSD-3-Clause"].replace("the University", "Nobody, Inc.").replace("REGENTS", "COPYRIGHT HOLDERS")
    apache = files["Apache-2.0"]
    # Holders are made up for the test.
    copies = [
        ("MIT", "MIT License\n\nCopyright (c) 2020 A. Nobody\n\n" + files["MIT"]),
        ("MIT", "# The MIT License (MIT)\n\nCopyright © 2020 A. Nobody\n\n" + files["MIT"]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2021, Nobody\nAll rights reserved.\n\n" + bsd.split("\n\n", 1)[1]),
        ("Apache-2.0", apache[: apache.index("END OF TERMS")]),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2019 A. Nobody")),
        ("GPL-2.0", files["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                                            "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        *files.items(),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(copies)], "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.find_licences(docs).collect()}
    assert [found[i] for i in range(len(copies))] == [name for name, _ in copies]
    assert {"Apache-2.0", "GPL-3.0", "BSD-2-Clause", "LGPL-2.1", "MPL-2.0", "CC-BY-SA-4.0"} <= set(files)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        sharding.shard_documents(none),
        mixing.mix_sources(none),
        contamination.find_contamination(none, benchmark),
        near_duplicates.group_near_duplicates(none),
        repeats.remove_repeats(none),
        language.identify_language(none, language.fit_languages(none)),
        toxicity.score_toxicity(none, toxicity.fit_on_labels(none, none.selectExpr("doc_id", "score as toxic"))),
        search.search_documents(none, none.withColumnRenamed("doc_id", "query_id")),
        urls.judge_urls(none.selectExpr("doc_id as page_id", "text as url")),
        licences.find_licences(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert contamination.find_contamination(docs, benchmark).filter("size(items) > 0").count() == 0


def test_repeated_rows_keep_their_place(docs, rows):
    twice = docs.union(docs)
    assert sharding.shard_documents(twice, 4).select("shard", "slot").distinct().count() == 2 * len(rows)
    assert near_duplicates.group_near_duplicates(twice).count() == 2 * len(rows)
    assert near_duplicates.keep_one_of_each(twice).count() == near_duplicates.keep_one_of_each(docs).count()
    assert repeats.remove_repeats(twice, 100, 40).count() == 2 * len(rows)
