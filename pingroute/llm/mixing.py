"""Mixing sources to target weights by weighted fair queueing over shuffled documents.

Every source is a queue of its documents in a fixed random order, replayed up
to ``repeats`` times. A copy's virtual finish time is the source's words so far
divided by the source's target; all copies, ordered by that time, are taken
until the whole budget is spent. Half of the copy itself counts as sent by then,
so that a source misses its target by half a document at most, not a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingroute.llm.text import sent_if_small, settled, word_count

#: Weights given to the sources in code-point order, over and over.
WEIGHTS = (5, 2, 1)
#: How often a document may be used, so a source gives at most this many times its words.
REPEATS = 3
#: Queues are cut into this many even stretches, whose totals are summed before the rows inside them.
STRETCHES = 4096

_ORDER = ["_hash", "_tie"]


def targets(sized: DataFrame, source: str = "source", size: str = "size", weights: tuple[float, ...] = WEIGHTS,
            repeats: int = REPEATS) -> DataFrame:
    """One row per source: its size, weight and target share of the total size.

    No target exceeds ``repeats`` times the source; the excess goes to the other
    sources by weight. The common factor on the weights is the largest quotient
    (total - capped targets) / (other weights) over the sources sorted by the
    factor at which they reach their cap.
    """
    sizes = sized.groupBy(F.col(source).alias("_source")).agg(F.sum(size).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("_source").isNull(), "_source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("_cap", repeats * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    later = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("_source")).rowsBetween(0, Window.unboundedFollowing)
    open_caps, open_weights = F.sum("_cap").over(later), F.sum("weight").over(later)
    rows = (rows.withColumn("_total", F.sum("source_size").over(everything))
            .withColumn("_all_caps", F.sum("_cap").over(everything))
            .withColumn("_factor", (F.col("_total") - F.col("_all_caps") + open_caps) / open_weights)
            .withColumn("_factor", F.max("_factor").over(everything)))
    return rows.select("_source", "source_size", "weight", F.least(F.col("_cap"), F.col("_factor") * F.col("weight"))
                       .alias("target"))


def _running(rows: DataFrame, keys: list[str], order: list[str], stretch: Column, value: str) -> DataFrame:
    """``rows`` with ``running``: the total of ``value`` up to each row of its key, in ``order``.

    The totals of short stretches are summed first, so no key is ever gathered in one task.
    """
    cut = rows.withColumn("_stretch", stretch)
    totals = cut.groupBy(*keys, "_stretch").agg(F.sum(value).alias("_sum"))
    before = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_stretch").alias("_at"), F.coalesce(
        F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    match = F.col("_stretch") == F.col("_at")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy(*keys, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.join(before, match).withColumn("running", F.col("_before") + F.sum(value).over(inside))
            .drop("_stretch", "_at", "_before", *[f"_{k}" for k in keys]))


def plan_mix(sized: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
             weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS, seed: int = 1) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row (0 to ``repeats``).

    ``sized`` should hold only the columns that are needed, not the texts. The
    shuffle is a hash of the row, so reruns agree. A null source is a source of
    its own; empty documents are taken as often as their neighbours; rows alike
    in every column count one by one.
    """
    rows = settled(sized.withColumn("_hash", F.xxhash64(F.lit(seed), doc_id))
                   .withColumn("_tie", F.xxhash64(F.lit(seed), *sized.columns)))
    goals = sent_if_small(settled(targets(rows, source, size, weights, repeats)))
    slot = F.shiftright("_hash", 52)  # 4096 even ranges of the hash
    queue = _running(rows.select(F.col(source).alias("q"), F.col(size).alias("n"), *_ORDER), ["q"], _ORDER, slot, "n")
    queue = queue.join(goals, F.col("q").eqNullSafe(F.col("_source")))
    copies = settled(queue.select("q", "n", *_ORDER, F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)), lambda turn: F.struct(turn.alias("turn"), F.when(
            F.col("target") > 0, (turn * F.col("source_size") + F.col("running") - F.col("n") / 2) / F.col("target"))
            .otherwise(F.lit(0.0)).alias("finish")))).alias("c")).select("q", "n", *_ORDER, "c.*"))
    budget = goals.agg(F.sum("source_size").alias("_budget"))
    ordered = _running(copies, [], ["finish", "q", "turn", *_ORDER], F.floor(F.col("finish") * STRETCHES), "n")
    taken = ordered.join(F.broadcast(budget), F.col("running") - F.col("n") / 2 <= F.col("_budget"))
    last = taken.groupBy(F.col("q").alias("_queue")).agg(F.max(F.struct("turn", *_ORDER)).alias("_last"))
    goals = sent_if_small(settled(goals.join(last, F.col("_source").eqNullSafe(F.col("_queue")), "left")))
    reached = F.struct(*_ORDER) <= F.struct(*[F.col("_last")[c] for c in _ORDER])
    return (rows.join(goals, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("copies", F.coalesce(F.col("_last")["turn"] + reached.cast("int"), F.lit(0)))
            .select(*sized.columns, "source_size", "target", "copies"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, its columns unchanged whatever their names."""
    key = F.xxhash64(doc_id, text, source)
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size"), key.alias("row"))
    plan = plan_mix(sized).groupBy("row").agg(F.max("copies").alias("copies")).where("copies > 0")
    whole = docs.select(key.alias("row"), F.struct("*").alias("doc"))
    return (whole.join(plan, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
