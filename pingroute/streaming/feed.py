"""The relay on a stream: accepted updates that reach an open channel, appended to the viewers' feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pingroute import schemas
from pingroute.operators import channels
from pingroute.streaming import in_order
from pingroute.streaming.job import judge_next

FEED = "device_id string, seq bigint, frame string"
OPEN_CHANNELS = "device_id string, open_seq bigint"
PINGS, EVENTS = "pings", "events"
#: Event id of a channel that was opened in an earlier step; it comes before all events of its device.
CARRIED = -(2**63)


def relay_step(step: in_order.Step, rows: DataFrame) -> None:
    """Judge the next pings, apply the next viewer events, and write the frames of delivered updates."""
    updates = judge_next(step, rows.where(F.col(in_order.LANE) == PINGS).select(*schemas.PING_COLUMNS))
    carried = step.state("open_channels", OPEN_CHANNELS).select(
        "device_id", F.col("open_seq").alias("seq"), F.lit(CARRIED).cast("long").alias("sub_event_id"),
        F.lit(channels.OPEN).alias("action"))
    events = rows.where(F.col(in_order.LANE) == EVENTS).select("device_id", "seq", "sub_event_id", "action")
    intervals = step.write(channels.channel_intervals(events.unionByName(carried)), "channels")
    step.write(intervals.where(F.col("close_seq").isNull()).select("device_id", "open_seq"), "open_channels")
    feed = channels.device_feed(channels.gate_by_channel(updates, intervals))
    step.write(feed.repartitionByRange("device_id", "seq").sortWithinPartitions("device_id", "seq"), "feed")


def start_relay(pings: DataFrame, subscriptions: DataFrame, root: str, checkpoint: str,
                available_now: bool = False) -> StreamingQuery:
    """Start the relay over two streams, each in ascending ``seq``; either may be read further than the other."""
    lane, at = F.lit(PINGS).alias(in_order.LANE), F.col("seq").alias(in_order.AT)
    arrivals = pings.select(lane, at, *schemas.PING_COLUMNS, F.lit(None).cast("long").alias("sub_event_id"),
                            F.lit(None).cast("string").alias("action"))
    events = subscriptions.select(
        F.lit(EVENTS).alias(in_order.LANE), at, "seq", "device_id", F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"), F.lit(None).cast("long").alias("ts_ms"), "sub_event_id", "action")
    return in_order.start(arrivals.unionByName(events), root, checkpoint, 2, relay_step, available_now=available_now)
