"""The set of open viewer channels, maintained from the subscription event stream."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from pingroute.operators.channels import CLOSE, OPEN

STATE_SCHEMA = "open_seq long, last_seq long, last_event long"
CHANGE_OUTPUT = "device_id string, open_seq long, close_seq long"


def _step(key, pdfs, state):
    pdf = pd.concat(list(pdfs), ignore_index=True).drop_duplicates("sub_event_id")
    pdf = pdf.sort_values(["seq", "sub_event_id"], kind="mergesort")
    open_seq, last_seq, last_event = state.get if state.exists else (None, None, None)
    changes = []
    for seq, event, action in zip(pdf["seq"].tolist(), pdf["sub_event_id"].tolist(), pdf["action"].tolist()):
        if last_seq is not None and (seq, event) <= (last_seq, last_event):
            continue
        last_seq, last_event = seq, event
        if action == OPEN and open_seq is None:
            open_seq = seq
            changes.append((key[0], seq, None))
        elif action == CLOSE and open_seq is not None:
            changes.append((key[0], open_seq, seq))
            open_seq = None
    state.update((open_seq, last_seq, last_event))
    if changes:
        yield pd.DataFrame(changes, columns=["device_id", "open_seq", "close_seq"]).astype(
            {"open_seq": object, "close_seq": object})


def channel_changes(subscriptions: DataFrame) -> DataFrame:
    """Stream of channel openings (``close_seq`` null) and closings, one row per change.

    Events of a device are taken in (seq, sub_event_id) order; copies and
    events already applied are skipped; actions other than exactly ``open``
    and ``close`` are ignored.
    """
    events = (subscriptions.where(F.col("action").isin(OPEN, CLOSE))
              .select("device_id", "seq", "sub_event_id", "action"))
    return events.groupBy("device_id").applyInPandasWithState(
        _step, CHANGE_OUTPUT, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_channel_tracking(subscriptions: DataFrame, changes_path: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Start the channel stream: changes go to a Parquet table, the open set stays in state."""
    writer = (channel_changes(subscriptions).writeStream.format("parquet").outputMode("append")
              .option("path", changes_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def open_channels(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Devices whose channel is open now, read from the stream's state: ``device_id, open_seq``."""
    state = spark.read.format("statestore").load(checkpoint)
    return (state.where(F.col("value.groupState.open_seq").isNotNull())
            .select(F.col("key.device_id").alias("device_id"),
                    F.col("value.groupState.open_seq").alias("open_seq")))
