"""Per-minute ping and device counts by device clock, kept up to date as pings stream in.

Late pings update their minute, in whatever order they arrive; nothing is
dropped, so there is no watermark. Rows with equal ``seq`` are copies of one
arrival and count once. Which arrivals were counted is remembered as one bitmap
for every :data:`RANGE` positions of the ingest log, so that memory grows by
bits, and neither a busy device nor a busy minute is gathered in one task. A
minute's own state is its count and its device ids, at most the fleet.

Every micro-batch appends the minutes that it changed, with their new totals, to
a log table; :func:`minute_counts` returns the latest totals of each minute.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MS_PER_MINUTE = 60_000
#: Positions of the ingest log whose bitmap is one piece of state.
RANGE_BITS = 16
RANGE = 1 << RANGE_BITS


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The arrivals of one range that were not seen before, summed by device and minute."""
    seen = (np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool) if state.exists
            else np.zeros(RANGE, bool))
    for rows in batches:
        rows = rows.drop_duplicates("place")
        rows = rows[~seen[rows["place"].to_numpy()]]
        seen[rows["place"].to_numpy()] = True
        if len(rows):
            yield rows.groupby(["device_id", "minute"], dropna=False).size().reset_index(name="pings")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def new_arrivals(pings: DataFrame) -> DataFrame:
    """Stream of ``device_id, window_start, pings``: arrivals with a clock, each counted when it first comes in."""
    minute = F.expr(f"ts_ms div {MS_PER_MINUTE} - if(ts_ms % {MS_PER_MINUTE} < 0, 1, 0)")
    placed = pings.where(F.col("ts_ms").isNotNull()).select(
        F.shiftright("seq", RANGE_BITS).alias("range"), F.pmod("seq", F.lit(RANGE)).alias("place"), "device_id",
        minute.alias("minute"))
    unseen = placed.groupBy("range").applyInPandasWithState(
        _unseen, "device_id string, minute bigint, pings bigint", "seen binary", "append", GroupStateTimeout.NoTimeout)
    return unseen.select(
        "device_id", F.timestamp_micros(F.col("minute") * F.lit(MS_PER_MINUTE * 1000)).alias("window_start"), "pings")


def start_minute_counts(pings: DataFrame, log_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Start the stream; every micro-batch appends the minutes it changed (``batch_id, window_start, pings, devices``).

    A repeated micro-batch appends the same totals under the same batch id.
    """
    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.lit(batch_id).cast("long").alias("batch_id"), "window_start", "pings",
                     F.size("ids").cast("long").alias("devices")).write.mode("append").parquet(log_path)

    totals = new_arrivals(pings).groupBy("window_start").agg(
        F.sum("pings").alias("pings"), F.collect_set("device_id").alias("ids"))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append_changes)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def minute_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current totals per minute from the log of changes: ``window_start, pings, devices``."""
    latest = spark.read.parquet(log_path).groupBy("window_start").agg(
        F.max(F.struct("batch_id", "pings", "devices")).alias("last"))
    return latest.select("window_start", "last.pings", "last.devices")
