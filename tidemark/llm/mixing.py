"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.running import ROWS_PER_BUCKET, shuffle_position, with_running_total
from tidemark.llm.tables import hint_if_small, keep, read_table

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 7_919


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, budget: float | None = None, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Add each source's ``target`` in words to a table of (source, source_size).

    Sources in code point order, NULL last, take the weights in turn and share
    ``budget`` (all words when None). No target passes ``max_copies`` times its
    source's size; what is cut off goes to the others by weight. The result is
    the level at which the capped shares add up to the budget, found from one
    sorted pass over the table, which has one row for each source.
    """
    everything = Window.partitionBy()
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (in_turn - 1) % len(weights) + 1)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything) if budget is None else F.lit(float(budget))
    capped_before = F.coalesce(
        F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("total") - F.col("capped_before")) / F.col("weight_left")
    fits = level * F.col("weight") <= F.col("cap")
    share = F.max(F.when(fits, level)).over(everything) * F.col("weight")
    return (
        sizes.withColumns({"weight": weight, "cap": F.col("source_size") * float(max_copies), "total": total})
        .withColumns({"capped_before": capped_before, "weight_left": weight_left})
        .withColumn("target", F.least(F.col("cap"), F.coalesce(share, F.col("cap"))))
        .select("source", "source_size", "target")
    )


def mix_plan(docs: DataFrame, budget: float | None = None, seed: int = SEED) -> DataFrame:
    """How often each source is taken: one row for each source.

    ``docs`` has doc_id, source and size. Within a source the documents queue in
    shuffled order, again and again up to ``MAX_COPIES`` times. A document's
    virtual finish time is the source's words up to its end over the source's
    target. All documents are put in order of finish time and the queue is cut
    where the words reach the budget. ``full`` counts the whole passes before
    the cut, and ``last_position`` is the shuffle position up to which the next
    pass got (NULL: no further document).
    """
    spark = docs.sparkSession
    queued = keep(docs.select("source", "size", shuffle_position(F.col("doc_id"), seed).alias("position")), "queue")
    targets = keep(
        source_targets(queued.groupBy("source").agg(F.sum("size").alias("source_size")), budget), "targets"
    )
    running = with_running_total(queued, ["source"], F.col("position"), F.col("size"), "words", "_all")
    of = targets.withColumnRenamed("source", "_source")
    timed = keep(
        running.filter("size > 0")
        .join(hint_if_small(of), F.col("source").eqNullSafe(F.col("_source")))
        .filter("target > 0")
        .select(
            "source",
            "size",
            "position",
            F.explode(F.sequence(F.lit(0), F.lit(MAX_COPIES - 1))).alias("done"),
            ((F.col("done") * F.col("source_size") + F.col("words")) / F.col("target")).alias("finish"),
        ),
        "finish-times",
    )
    cut = _cut(timed, targets.agg(F.sum("target")).first()[0] or 0.0)
    taken = timed.filter(F.col("finish") <= cut)
    reached = taken.groupBy("source").agg(F.max(F.struct("done", "position")).alias("last"))
    ends = timed.groupBy("source").agg(F.max("position").alias("end"))
    passed = F.col("last.position") >= F.col("end")
    plan = (
        reached.withColumnRenamed("source", "_source")
        .join(ends, F.col("_source").eqNullSafe(F.col("source")))
        .select(
            "source",
            (F.col("last.done") + passed.cast("int")).alias("full"),
            F.when(~passed, F.col("last.position")).alias("last_position"),
        )
    )
    return targets.withColumnRenamed("source", "_source").join(
        plan, F.col("_source").eqNullSafe(F.col("source")), "left"
    ).select(F.col("_source").alias("source"), "source_size", "target", "full", "last_position")


def _cut(timed: DataFrame, budget: float) -> float:
    """The latest finish time at which the words in order of it fit the budget.

    Sums over slices of time find the slice where the budget runs out; only
    that slice is put in order.
    """
    slices = max(1, timed.count() // ROWS_PER_BUCKET)
    # The words up to time 1 fit by definition, and up to time 2 hardly can.
    soon = timed.filter("finish <= 2").withColumn("slice", F.ceil(F.col("finish") * slices))
    order = Window.orderBy("slice")
    sums = soon.groupBy("slice").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("up_to", F.sum("words").over(order))
    allowed = budget * (1 + 1e-12)
    over = sums.filter(F.col("up_to") > allowed).orderBy("slice").first()
    if over is None:
        return 2.0
    inside = soon.filter(F.col("slice") == over["slice"]).groupBy("finish").agg(F.sum("size").alias("words"))
    inside = inside.withColumn("up_to", F.sum("words").over(Window.orderBy("finish")))
    room = allowed - (over["up_to"] - over["words"])
    last = inside.filter(F.col("up_to") <= room).agg(F.max("finish")).first()[0]
    return last if last is not None else (over["slice"] - 1) / slices


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``copies`` (how often the mix takes a document), and its source's plan."""
    of = plan.withColumnRenamed("source", "_source")
    position = shuffle_position(F.col("doc_id"), seed)
    more = F.coalesce(position <= F.col("last_position"), F.lit(False)).cast("int")
    return (
        docs.join(hint_if_small(of), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.coalesce(F.col("full"), F.lit(0)) + more)
        .drop("_source", "full", "last_position")
    )


def mix_sources(docs: DataFrame, budget: float | None = None, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    A NULL source is a source of its own. NULL, empty and blank texts have no
    words: they take nothing from the budget and are left out. Repeated rows
    queue together and are taken alike. An empty table gives an empty result.
    Other columns are kept as they are.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = keep(mix_plan(sized, budget, seed), "mix-plan")
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return (
        with_copies(rows, plan, seed)
        .filter(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"))
        .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("row.*")
    )


def mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    sized = keep(docs, "sizes")
    plan = keep(mix_plan(sized), "mix-plan")
    return with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
