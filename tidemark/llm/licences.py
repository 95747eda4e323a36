"""Find licence texts by the digest of their canonical form."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

#: What notices call each licence. Full texts, where there are any, are in ``licence_texts``.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
    ),
    "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License 1.0", "Boost Software License, Version 1.0"),
    "Unlicense": ("Unlicense",),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"),
    "Artistic-1.0-Perl": (),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    **{f"MPL-{v}": (f"Mozilla Public License {v}", f"Mozilla Public License, Version {v}") for v in ("1.1", "2.0")},
    **{
        f"{short}-{v}.{minor}": tuple(
            f"{name}{sep}{n}" for name in (f"GNU {full}", f"GNU {full} ({short})", f"GNU {short}", short)
            for sep in (" ", " v", " version ") for n in ([f"{v}", f"{v}.0"] if minor == "0" else [f"{v}.{minor}"])
        )
        for short, full, versions in (
            ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
            ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
            ("LGPL", "Library General Public License", ("2.0",)),
            ("AGPL", "Affero General Public License", ("3.0",)),
            ("GFDL", "Free Documentation License", ("1.2", "1.3")),
        )
        for v, minor in (version.split(".") for version in versions)
    },
    **{
        f"CC-{code}-{v}": (
            f"CC {code} {v}",
            *(f"{by}{full} {v} {port}{end}" for by in ("Creative Commons ", "") for end in ("", " License")
              for port in (("International",) if v == "4.0" else ("Unported",))),
        )
        for code, full in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for v in ("3.0", "4.0")
    },
    "CC-BY-3.0-US": ("Creative Commons Attribution 3.0 United States License",),
    "CC-BY-SA-3.0-US": ("Creative Commons Attribution-ShareAlike 3.0 United States License",),
}
#: Terms that end here may be followed by advice on their use, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _known_texts(name: str) -> tuple[str, ...]:
    """The full text of a licence as its copies have it, then the notices that point to it."""
    file = resources.files("tidemark.llm") / "licence_texts" / f"{name}.txt"
    texts = [file.read_text("utf-8")] if file.is_file() else []
    for text in texts[:1]:
        terms, end, _ = text.partition(END_OF_TERMS)
        texts += [terms + end, terms] if end else []
        if len(text) < 3_000:  # short ones are also copied without their items' numbers
            texts.append(re.sub(r"(?m)^\s*\d\. ", "", text))
    if name == "ISC":
        texts.append(texts[0].replace("and/or", "and"))
    return *dict.fromkeys(texts), *(f"Licensed under the {n}." for n in NAMES[name]), f"SPDX-License-Identifier: {name}"


#: Known licences: full texts and the notices that point to them.
LICENCES: dict[str, tuple[str, ...]] = {name: _known_texts(name) for name in NAMES}

#: Lines that name the holder, not the terms.
HOLDER_LINE = (
    r"(?im)^\W*(copyright\b|\(c\)|©)[^\r\n]*\d{4}[^\r\n]*$"
    r"|^\W*copyright\W*(\(c\)|©)[^\r\n]*$"
    r"|^\W*copyright\W+(yyyy|year)\b[^\r\n]*$"
    r"|^\W*all rights reserved\W*$"
)
#: Titles that some copies put before the terms; in canonical words.
TITLE = (
    r"^(the )?((mit|expat|x11|isc|zlib|zlib libpng|((new|modified|revised|simplified) )?bsd( [23] clause)?"
    r"( new or revised| new| revised| simplified)?|[23] clause bsd) license( mit| isc| zlib)?|unlicense) (?=.)"
)
#: How a notice begins; in canonical words.
NOTICE = (
    r"^((this|the) (work|project|software|program|library|package|code|document|text|file) is )?"
    r"(licensed|released|distributed|published|available) under ((the )?terms of )?((the|a|an) )?(?=.)"
)
_SOME = r"([\p{L}\p{N}]+ ){1,20}?"
#: Names and addresses of holders inside the terms, and what is left without them; in canonical words.
HOLDERS = {
    rf"\bneither the name {_SOME}nor the names of\b": "neither the name nor the names of",
    rf"\bprovided by {_SOME}as is\b": "provided as is",
    rf"\bas is and {_SOME}disclaims?\b": "as is and disclaims",
    rf"\bin no event shall {_SOME}be liable\b": "in no event shall be liable",
    r"\b(51 franklin st(reet)?( fifth floor)?|59 temple place( suite 330)?|675 mass ave) (boston|cambridge) ma [0-9 ]+(usa )?": "",
}
#: Spellings to treat as one.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
}


def canonical(text: Column) -> Column:
    """Lower-case words and numbers with single spaces, without title and holders."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, HOLDER_LINE, "")), "&", " and ")
    words = F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        words = F.regexp_replace(words, rf"\b{spelling}\b", usual)
    for holder, rest in HOLDERS.items():
        words = F.regexp_replace(words, holder, rest)
    return F.regexp_replace(F.regexp_replace(words, TITLE, ""), NOTICE, "under ")


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; NULL when nothing is left of it."""
    words = canonical(text)
    return F.when(words != "", F.sha2(words, 256))


def telling_words(texts: list[str]) -> list[str]:
    """A few starts of words such that every canonical text of ``texts`` holds one of them.

    Canonical texts keep their words whole, so a text without any of these
    starts equals none of ``texts``. Words with two spellings serve by the
    start that both share.
    """
    stems = {w: os.path.commonprefix([a, b]) for a, b in SPELLINGS.items() for w in (a, b) if " " not in a + b}
    parts = {w for a, b in SPELLINGS.items() if " " in a + b for w in (*a.split(), *b.split())} - set(stems)
    parts |= {"and", "by", "of", "the", "under"}  # "and" may be a sign; the others are in most texts
    left = [{stems.get(w, w) for w in t.split() if w.isascii()} - parts for t in texts]
    chosen = []
    while left:
        counts = Counter(w for words in left for w in words)
        if not counts:
            return [""]
        word = max(counts, key=lambda w: (counts[w] * len(w), w in stems.values(), w))
        chosen.append(word)
        left = [words for words in left if word not in words]
    return chosen


def find_licences(
    docs: DataFrame, known: Mapping[str, tuple[str, ...]] = LICENCES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document, the licence that its whole text is, and those it contains.

    ``licence`` is set when the entire text is a known licence text.
    ``contained`` lists, in order, the licences that the text, a paragraph or a
    line of it equals. Texts are compared by digest after case, punctuation,
    titles, holders and spellings have been evened out, so other changes to a
    licence hide it. NULL, empty and symbol-only texts hold no licence.
    Repeated rows stay; rows that share a key share their findings. An empty
    table gives an empty result. Only ``key`` and ``text`` are read.
    """
    spark = docs.sparkSession
    rows = [(name, t) for name, texts in known.items() for t in texts]
    given = spark.createDataFrame(rows, "licence string, known string")
    terms = sorted({(r[0], r[1]) for r in given.select("licence", canonical(F.col("known"))).collect() if r[1]})
    digests = [(name, hashlib.sha256(words.encode()).hexdigest()) for name, words in terms]
    table = spark.createDataFrame(digests, "licence string, digest string")
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    blocks = F.array_union(F.split("text", r"\n[ \t\r]*\n"), F.split("text", "\n"))
    parts = F.concat(
        F.array(F.struct(F.col("text").alias("part"), F.lit(True).alias("whole"))),
        F.transform(blocks, lambda part: F.struct(part.alias("part"), F.lit(False).alias("whole"))),
    )
    starts = telling_words([words for _, words in terms])
    telling = rf"(?<![\p{{L}}\p{{N}}])({'|'.join(starts)})"
    likely = F.lit(False)
    for start in starts:
        likely |= F.contains(F.lower("text"), F.lit(start))
    found = (
        source.filter(likely)
        .select("key", F.inline(parts))
        .filter(F.lower("part").rlike(telling))
        .select("key", "whole", digest(F.col("part")).alias("digest"))
        .join(F.broadcast(table), "digest")
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("contained"),
        )
    )
    none = F.array().cast("array<string>")
    return (
        source.select("key")
        .join(found, "key", "left")
        .select(F.col("key").alias(key), "licence", F.coalesce("contained", none).alias("contained"))
    )


def licence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences in every document."""
    return find_licences(read_table(spark, tables_dir, "documents"))
