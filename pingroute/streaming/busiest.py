"""Devices that make up a large share of arriving pings, without a counter for every device.

The stream's state is one sketch of frequent items, whose size depends only on the wanted accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LISTS = "device_id string, approx_pings bigint, batch_id bigint"


def start_busiest(pings: DataFrame, share: float, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the stream; every micro-batch adds the current list to the table at ``path``.

    Counts are off by at most a twentieth of ``share`` of all pings. A device is listed from 0.95 times the share on, so
    none above the share is missed and none below 0.9 times the share is listed.
    """
    tracked = math.ceil(0.75 * 2 ** math.ceil(math.log2(3.5 / (share / 20))))  # the error is 3.5 / (tracked / 0.75)
    counted = pings.groupBy().agg(F.expr(f"approx_top_k_accumulate(device_id, {tracked})").alias("sketch"),
                                  F.count(F.lit(1)).alias("n"))

    def publish(state: DataFrame, batch_id: int) -> None:
        most = F.explode(F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")).alias("top")
        current = state.select("n", most).where(F.col("top.count") >= 0.95 * share * F.col("n")).select(
            F.col("top.item").alias("device_id"), F.col("top.count").alias("approx_pings"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        current.write.mode("append").parquet(path)

    writer = counted.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def busiest(spark: SparkSession, path: str) -> DataFrame:
    """The latest list; can be read while the stream runs."""
    lists = spark.read.schema(LISTS).parquet(path)
    latest = lists.agg(F.max("batch_id").alias("batch_id"))
    return lists.join(F.broadcast(latest), "batch_id").select("device_id", "approx_pings").distinct()
