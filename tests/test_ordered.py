import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pingroute.operators import ordered
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def keyed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 30)}"
        rows.append((key, i * 3 + rng.randint(0, 2), rng.choice([None, rng.randint(-50, 50)])))
    return spark.createDataFrame(rows, "k string, o long, v long")


@pytest.mark.parametrize("rows_per_block", [1, 37, 10_000])
def test_blocked_windows_equal_plain_windows(spark, keyed, rows_per_block):
    w = Window.partitionBy("k").orderBy("o")
    expected = (keyed.withColumn("r", F.row_number().over(w)).withColumn("pv", F.lag("v").over(w))
                .withColumn("mx", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("sm", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    got = ordered.rank_within(keyed, ["k"], ["o"], "r", rows_per_block)
    got = ordered.previous_within(got, ["k"], ["o"], ["v"], "p", rows_per_block)
    got = ordered.prefix_within(got, ["k"], ["o"], F.col("v"), "mx", "max", False, rows_per_block)
    got = ordered.prefix_within(got, ["k"], ["o"], F.col("v"), "sm", "sum", True, rows_per_block)
    cols = ["k", "o", "v", "r", "pv", "mx", "sm"]
    assert spark_rows(got.select(*cols)) == spark_rows(expected.select(*cols))


def test_busy_keys_are_split(spark, keyed):
    busy = ordered.busy_keys(keyed, ["k"], ["o"], 100)
    assert [r.k for r in busy.collect()] == ["hot"]
    assert ordered.busy_keys(keyed, ["k"], ["o"], 10_000) is None
    blocks = ordered.with_blocks(keyed, ["k"], ["o"], busy).where(F.col("k") == "hot")
    assert blocks.select("_blk").distinct().count() >= 5


def test_an_outlier_does_not_fill_one_block(spark):
    rows = [("hot", i) for i in range(5000)] + [("hot", 10**15), ("calm", 3)]
    df = spark.createDataFrame(rows, "k string, o long")
    busy = ordered.busy_keys(df, ["k"], ["o"], 100)
    sizes = [r["count"] for r in ordered.with_blocks(df, ["k"], ["o"], busy).where("k = 'hot'").groupBy("_blk").count().collect()]
    assert sum(sizes) == 5001 and len(sizes) >= 50
    assert max(sizes) <= 200


def test_rows_of_a_busy_key_are_not_brought_together(spark, keyed):
    busy = ordered.busy_keys(keyed, ["k"], ["o"], 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ordered.with_blocks(keyed, ["k"], ["o"], busy)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in plan


def test_rows_in_blocks_are_computed_once(spark, keyed):
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    busy = ordered.busy_keys(keyed, ["k"], ["o"], 100)
    rows = keyed.mapInArrow(counted, keyed.schema)
    for name, value in (("a", F.col("v")), ("b", F.col("a"))):
        rows = ordered.prefix_within(rows, ["k"], ["o"], value, name, busy=busy)
    assert rows.count() == runs.value == 2000


def test_blocks_may_be_smaller_than_a_busy_key(spark, keyed):
    sizes = ordered.with_blocks(keyed, ["k"], ["o"], ordered.busy_keys(keyed, ["k"], ["o"], 500, 50)).where(
        ordered.BUSY).groupBy("k", ordered.BLOCK).count().collect()
    assert len(sizes) > 10 and max(r["count"] for r in sizes) <= 100
