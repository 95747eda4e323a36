"""Allow or block URLs: by rules where one fits, else by gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.running import shuffle_position
from tidemark.llm.tables import keep, read_table

#: The trees are fitted on at most about this many labelled URLs.
TRAINING_URLS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A leaf of a tree needs so many of them, so that a few odd URLs make no rule.
LEAF_URLS = 20
#: Where no rule fits, a URL is blocked if the trees give that at least this probability.
BLOCK_FROM = 0.75
FEATURES = ["length", "host_length", "depth", "labels", "digits", "hyphens", "parameters", "entropy", "suffix_blocked"]


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, under a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; '' if none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the host's end up to ``?`` or ``#``; '' if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``ruled``: the longest rule that fits host and path, and its verdict; else NULL."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    # The longest rule comes first in the chain; length ties go by code point.
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host + r.path)):
        own = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        found = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fitting = F.when(own & F.col("path").startswith(r.path), found).otherwise(fitting)
    return urls.withColumn("_fit", fitting).withColumns({"rule": F.col("_fit.rule"), "ruled": F.col("_fit.verdict")}).drop("_fit")


def with_labels(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The URLs that the rules say something about, with ``label`` 1 for block and 0 for allow.

    A URL that a rule fits has that rule's verdict. A rule that blocks some paths
    of a host leaves its other paths alone, so a URL there that no rule fits is
    an example of an allowed one. Without those examples a few blocked
    paths would make the trees block every URL of the host's suffix.
    """
    spared = F.lit(False)
    for r in rules:
        if r.verdict == "block" and r.path not in ("", "/"):
            spared |= (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
    label = F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("double")).when(spared, 0.0)
    return urls.withColumn("label", label).filter("label is not null")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.greatest(F.length(text), F.lit(1))

    def bits(done: Column, c: Column) -> Column:
        share = (length - F.length(F.replace(text, c, F.lit("")))) / length
        return done - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), bits)


def with_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features of each URL, and its host's last label as ``suffix``."""
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.length(text)
    return urls.withColumns(
        {
            "length": length.cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.regexp_count("path", F.lit("/+[^/]")).cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "digits": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")).cast("double"),
            "entropy": F.coalesce(_entropy(text), F.lit(0.0)),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


class UrlModel(NamedTuple):
    """Fitted trees, and the share of blocked URLs by host suffix with its mean."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked: float


def fit_urls(labelled: DataFrame, most: int = TRAINING_URLS, seed: int = 11) -> UrlModel:
    """Fit the trees on URLs with their ``label`` (1: block).

    A random sample of at most about ``most`` URLs is used, so the table of
    suffixes has no more rows than that either. Without URLs of both labels
    there are no trees, and every URL gets the only label there is (allow
    when there is none).
    """
    share = most / max(1, labelled.count())
    sample = labelled.filter(shuffle_position(F.col("url"), seed) < share)
    sample = keep(with_features(sample).select(*FEATURES[:-1], "suffix", "label"), "labelled-urls")
    mean, kinds = sample.agg(F.avg("label"), F.count_distinct("label")).first()
    mean = mean or 0.0
    # Ten URLs' weight of the overall mean steadies the share of rare suffixes.
    suffixes = keep(
        sample.groupBy("suffix").agg(((F.sum("label") + 10 * mean) / (F.count("label") + 10)).alias("suffix_blocked")),
        "url-suffixes",
    )
    if kinds < 2:
        return UrlModel(None, suffixes, mean)
    rows = _vectors(sample, suffixes, mean).select("features", "label").coalesce(2)
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=4, stepSize=0.3, minInstancesPerNode=LEAF_URLS, seed=seed)
    return UrlModel(trees.fit(rows), suffixes, mean)


def _vectors(urls: DataFrame, suffixes: DataFrame, mean: float) -> DataFrame:
    known = urls.join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_blocked": mean})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """The host, path, fitting rule and verdict of every URL.

    The trees learn from the lexical features of the URLs that the rules label
    (see ``with_labels``), and judge all URLs that no rule fits: one is blocked if
    they are sure enough (``BLOCK_FROM``). NULL URLs and those without ``://``
    have an empty host and path, fit no rule and are judged by the trees.
    Repeated rows get the same verdict each; an empty table gives an empty
    result. Only ``key`` and ``url`` are read, whatever else the table has.
    """
    urls = pages.select(F.col(key), F.col(url).alias("url"))
    parts = with_rule(urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}), rules)
    model = fit_urls(with_labels(parts, rules))
    if model.trees is None:
        judged = parts.withColumn("block", F.lit(model.blocked))
    else:
        judged = model.trees.transform(_vectors(with_features(parts), model.suffixes, model.blocked))
        judged = judged.withColumn("block", vector_to_array("probability")[1])
    guess = F.when(F.col("block") >= BLOCK_FROM, "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))


def url_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
