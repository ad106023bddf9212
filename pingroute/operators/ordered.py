"""Ordered computations within a key (rank, previous row, running sums and maxima).

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task, so one
busy device (or one topic) would serialise the whole job. These helpers first
find the busy keys, those with more than ``rows_per_block`` rows, in one
partially aggregated pass. If there are none, every key fits one task and a
plain window is used. Otherwise busy keys are split into blocks, contiguous
ranges of their first ordering column; windows run per (key, block), and the
few rows that need the previous block (its last row, its running total) read
it from a per-block summary that is tiny next to the data and joined back.
Rows in blocks are read twice, so they are stored first: what they were
computed from runs once, however many of these helpers follow one another.

The order columns must order the rows of a key without ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingroute.session import stored, work_dir

DEFAULT_ROWS_PER_BLOCK = 2_000_000

#: Accuracy of the quantile sketches: blocks of up to a thousandth of a key's rows keep their size.
_SKETCH_SIZE = 4000

# Marker for "find the busy keys of this input" (the default of every helper).
CHECK = "check"

BLOCK = "_blk"
BUSY = "_busy"


def _order_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("bigint")
    return F.col(name)


def _cuts(df: DataFrame, keys: list[str], order: list[str], counts: DataFrame) -> DataFrame | None:
    """Per key in ``counts`` the values of the first order column that split its rows into ``_nblk`` blocks of about
    equal row counts; None without keys.

    The values come from one mergeable quantile sketch a key, so outliers and uneven rates don't matter.
    """
    work_dir(df.sparkSession)
    counts = counts.checkpoint()  # at most one row for every block of rows
    most = counts.agg(F.max("_nblk")).first()[0]
    if most is None:
        return None
    steps = 4 * int(most)  # a sketch is asked for the same shares for all keys; each key takes those it needs
    sketch = F.kll_sketch_agg_bigint(_order_value(df, order[0]).cast("long"), F.lit(_SKETCH_SIZE))
    shares = F.array(*[F.lit(i / steps) for i in range(1, steps)])
    step = F.lit(steps) / F.col("_nblk")
    cuts = F.transform(F.sequence(F.lit(1), F.greatest(F.col("_nblk") - 1, F.lit(1)).cast("int")),
                       lambda i: F.get("_all", F.least(F.round(i * step), F.lit(steps - 1)).cast("int") - 1))
    rows = df.select(*dict.fromkeys([*keys, order[0]])).join(F.broadcast(counts), keys)
    return (rows.groupBy(*keys).agg(F.first("_nblk").alias("_nblk"), sketch.alias("_sketch"))
            .select(*keys, "_nblk", F.kll_sketch_get_quantile_bigint("_sketch", shares).alias("_all"))
            .select(*keys, F.array_distinct(cuts).alias("_cuts")).checkpoint())


def busy_keys(df: DataFrame, keys: list[str], order: list[str],
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, block_rows: int | None = None) -> DataFrame | None:
    """Keys with more than ``rows_per_block`` rows, with the borders of their blocks; None if there are none.

    Blocks have about ``block_rows`` rows, by default ``rows_per_block``. The check is one partially aggregated pass and a tiny action. When no key
    is busy, every key fits one task and the helpers use plain windows. The
    busy keys' rows are then read once more to place the borders.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt")).where(F.col("_cnt") > F.lit(rows_per_block))
    return _cuts(df, keys, order, counts.select(*keys, F.ceil(F.col("_cnt") / F.lit(block_rows or rows_per_block)).alias("_nblk")))


def blocks_of(df: DataFrame, keys: list[str], order: list[str], rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
              least: int = 2) -> DataFrame | None:
    """Block borders of every key in ``df``, at least ``least`` blocks each, to split them whatever their size."""
    blocks = F.greatest(F.lit(least), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_block)))
    return _cuts(df, keys, order, df.groupBy(*keys).agg(blocks.cast("long").alias("_nblk")))


def with_blocks(df: DataFrame, keys: list[str], order: list[str], busy: DataFrame) -> DataFrame:
    """Add ``_blk`` and ``_busy``: busy keys are split into blocks of about equal row counts along ``order``.

    ``busy`` (from :func:`busy_keys`) holds at most ``rows / rows_per_block``
    keys and is broadcast: a shuffle by key would bring all rows of a busy key
    to one task. Ordinary keys get block 0. Rows with equal values in the first
    order column stay in one block.
    """
    value = _order_value(df, order[0])
    joined = df.join(F.broadcast(busy), keys, "left")
    block = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut < value)))
    return (joined.withColumn(BLOCK, F.coalesce(block, F.lit(0)).cast("long"))
            .withColumn(BUSY, F.col("_cuts").isNotNull())
            .drop("_cuts"))


def _in_block(keys, order) -> Window:
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def rank_within(df: DataFrame, keys: list[str], order: list[str], name: str,
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, busy=CHECK) -> DataFrame:
    """Add ``name``: the 1-based position of each row among its key's rows in ``order``."""
    return prefix_within(df, keys, order, F.lit(1).cast("long"), name, "sum", True, rows_per_block, busy)


def prefix_within(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                  how: str = "sum", inclusive: bool = True,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, busy=CHECK) -> DataFrame:
    """Add ``name``: running ``sum`` or ``max`` of ``value`` over the key's rows in ``order``.

    ``inclusive=False`` aggregates only strictly earlier rows (null for the first).
    ``busy`` may pass on the result of :func:`busy_keys` for a superset of
    ``df`` so that chained helpers check once.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    end = 0 if inclusive else -1
    if isinstance(busy, str):
        busy = busy_keys(df, keys, order, rows_per_block)
    if busy is None:
        frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.withColumn(name, agg(value).over(frame))
    b = stored(with_blocks(df, keys, order, busy).withColumn("_val", value), "blocks")
    frame = _in_block(keys, order).rowsBetween(Window.unboundedPreceding, end)
    b = b.withColumn("_local", agg("_val").over(frame))
    totals = b.where(F.col(BUSY)).groupBy(*keys, BLOCK).agg(agg("_val").alias("_tot"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (totals.select(*keys, BLOCK, agg("_tot").over(earlier).alias("_carry"))
             .where(F.col("_carry").isNotNull()))
    out = b.join(carry, keys + [BLOCK], "left")
    if how == "sum":
        both_null = F.col("_local").isNull() & F.col("_carry").isNull()
        combined = F.when(~both_null, F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    return out.withColumn(name, combined).drop(BLOCK, BUSY, "_val", "_local", "_carry")


def previous_within(df: DataFrame, keys: list[str], order: list[str], cols: list[str], prefix: str = "prev_",
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, busy=CHECK) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the key's previous row in ``order``.

    Also adds ``prefix + "exists"``, false on the key's first row. ``busy`` is
    as in :func:`prefix_within`.
    """
    if isinstance(busy, str):
        busy = busy_keys(df, keys, order, rows_per_block)
    if busy is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn(prefix + "exists", F.row_number().over(w) > 1)
        for c in cols:
            out = out.withColumn(prefix + c, F.lag(c).over(w))
        return out
    b = stored(with_blocks(df, keys, order, busy), "blocks")
    w = _in_block(keys, order)
    b = b.withColumn("_first", F.row_number().over(w) == 1)
    for c in cols:
        b = b.withColumn(prefix + c, F.lag(c).over(w))
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    tails = b.where(F.col(BUSY)).groupBy(*keys, BLOCK).agg(F.max_by(row, F.struct(*order)).alias("_tail"))
    before = (tails.select(*keys, BLOCK, F.lag("_tail").over(Window.partitionBy(*keys).orderBy(BLOCK)).alias("_before"))
              .where(F.col("_before").isNotNull()))
    out = b.join(before, keys + [BLOCK], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(prefix + c)))
    out = out.withColumn(prefix + "exists", ~F.col("_first") | F.col("_before").isNotNull())
    return out.drop(BLOCK, BUSY, "_first", "_before")
