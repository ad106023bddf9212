"""Viewer channels: which accepted updates reach a live feed.

A viewer opens or closes the feed of one device. Per device, in arrival order
(``seq``, then ``sub_event_id``): an ``open`` with no channel open starts one,
later opens reuse it, a ``close`` ends it, a close with none open does nothing.
Only the exact actions ``open`` and ``close`` count. An update with seq ``s`` is
delivered when a channel has ``open_seq < s`` and is not closed before ``s``
(``close_seq`` null or ``s <= close_seq``); on equal seq the ping came first.

Channels of a device never overlap, so each update can match at most one
channel: the latest opening before it. That is an as-of lookup, computed as a
running maximum over the merged, seq-ordered stream of updates and openings
rather than a join that pairs every update with every channel of its device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute.functions.payload import ping_payload, sse_frame
from pingroute.functions.time import utc_hour
from pingroute.operators import ordered

OPEN, CLOSE = "open", "close"
EVENT_ORDER = ["seq", "sub_event_id"]


def distinct_events(subscriptions: DataFrame) -> DataFrame:
    """Subscription events with copies (equal ``sub_event_id``) counted once."""
    return subscriptions.dropDuplicates(["device_id", "sub_event_id"])


def channel_intervals(subscriptions: DataFrame, rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One row per channel: ``device_id, open_seq, close_seq`` (null while open)."""
    events = (distinct_events(subscriptions)
              .where(F.col("action").isin(OPEN, CLOSE))
              .select("device_id", "seq", "sub_event_id", "action"))
    busy = ordered.busy_keys(events, ["device_id"], EVENT_ORDER, rows_per_block)
    events = ordered.previous_within(events, ["device_id"], EVENT_ORDER, ["action"], "prev_", rows_per_block, busy)
    changes = (events.where(F.col("action") != F.coalesce(F.col("prev_action"), F.lit(CLOSE)))
               .select("device_id", "seq", "sub_event_id", "action"))
    changes = ordered.previous_within(changes, ["device_id"], EVENT_ORDER, ["seq", "sub_event_id"],
                                      "from_", rows_per_block, busy)
    opens = changes.where(F.col("action") == OPEN).select(
        "device_id", F.col("seq").alias("open_seq"), F.col("sub_event_id").alias("open_event"))
    closes = changes.where(F.col("action") == CLOSE).select(
        "device_id", F.col("from_seq").alias("open_seq"), F.col("from_sub_event_id").alias("open_event"),
        F.col("seq").alias("close_seq"))
    return opens.join(closes, ["device_id", "open_seq", "open_event"], "left").select(
        "device_id", "open_seq", "close_seq")


def with_channel(updates: DataFrame, channels: DataFrame, rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK,
                 busy=ordered.CHECK) -> DataFrame:
    """Updates with ``delivered``: whether a channel of the device was open at the update's seq.

    ``busy`` may hold the :func:`ordered.busy_keys` of a table that covers
    updates and openings; otherwise the updates are computed once more to find them.
    """
    ups = updates.select("*", F.lit(0).alias("_kind"), F.lit(None).cast("struct<o:bigint,c:bigint>").alias("_ch"))
    opens = channels.select(
        "device_id", F.col("open_seq").alias("seq"), F.lit(1).alias("_kind"),
        # A channel that is still open outlasts any that closed again at the seq it opened at.
        F.struct(F.col("open_seq").alias("o"), F.coalesce("close_seq", F.lit(2**63 - 1)).alias("c")).alias("_ch"))
    merged = ups.unionByName(opens, allowMissingColumns=True)
    merged = ordered.prefix_within(merged, ["device_id"], ["seq", "_kind", "_ch"], F.col("_ch"), "_latest",
                                   "max", False, rows_per_block, busy)
    latest = F.col("_latest")
    delivered = latest.isNotNull() & (F.col("seq") <= latest["c"])
    return (merged.where(F.col("_kind") == 0)
            .withColumn("delivered", F.coalesce(delivered, F.lit(False)))
            .drop("_kind", "_ch", "_latest"))


def gate_by_channel(updates: DataFrame, channels: DataFrame, **kw) -> DataFrame:
    """Updates that reached an open channel."""
    return with_channel(updates, channels, **kw).where(F.col("delivered")).drop("delivered")


def undelivered(updates: DataFrame, channels: DataFrame, **kw) -> DataFrame:
    """Updates that reached nobody: no channel of the device was open at that moment."""
    return with_channel(updates, channels, **kw).where(~F.col("delivered")).drop("delivered")


def device_feed(delivered: DataFrame, device_ids: list[str] | None = None) -> DataFrame:
    """Each delivered update as a server-sent-event frame; ``seq`` is the feed order."""
    if device_ids is not None:
        delivered = delivered.where(F.col("device_id").isin(*device_ids))
    payload = ping_payload(F.col("device_id"), F.col("latitude"), F.col("longitude"), F.col("ts_ms"))
    return delivered.select("device_id", "seq", sse_frame(payload).alias("frame"))


def position_at_open(updates: DataFrame, channels: DataFrame,
                     rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK, busy=ordered.CHECK) -> DataFrame:
    """For each channel, the device's accepted ping with the largest seq at or below ``open_seq``.

    A ping that shares its seq with the opening came first. ``busy`` is as in :func:`with_channel`.
    """
    ping = F.struct(*[F.col(c).alias(c) for c in ["seq", "latitude", "longitude", "ts_ms"]])
    ups = updates.select("device_id", "seq", F.lit(0).alias("_kind"), ping.alias("_ping"),
                         F.lit(None).cast("bigint").alias("close_seq"))
    opens = channels.select("device_id", F.col("open_seq").alias("seq"), F.lit(1).alias("_kind"),
                            F.lit(None).cast(ups.schema["_ping"].dataType).alias("_ping"), "close_seq")
    merged = ordered.prefix_within(ups.unionByName(opens), ["device_id"], ["seq", "_kind", "close_seq"],
                                   F.col("_ping"), "_before", "max", False, rows_per_block, busy)
    return merged.where(F.col("_kind") == 1).select(
        "device_id", F.col("seq").alias("open_seq"), F.col("_before.seq").alias("seq"),
        F.col("_before.latitude").alias("latitude"), F.col("_before.longitude").alias("longitude"),
        F.col("_before.ts_ms").alias("ts_ms"))


def quarantine(subscriptions: DataFrame) -> DataFrame:
    """Events whose action is null or not exactly ``open``/``close``, with the reason."""
    action = F.col("action")
    reason = F.when(action.isNull(), F.lit("null_action")).when(~action.isin(OPEN, CLOSE), F.lit("unknown_action"))
    return (distinct_events(subscriptions).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("sub_event_id", "device_id", "action", "reason"))


def watched_without_pings(subscriptions: DataFrame, pings: DataFrame) -> DataFrame:
    """Devices named by subscription events that never sent a ping, with their event count."""
    watched = subscriptions.groupBy("device_id").agg(F.count_distinct("sub_event_id").alias("events"))
    pinged = pings.select("device_id").distinct()
    return watched.join(pinged, "device_id", "left_anti")


def coverage(updates_flagged: DataFrame, channels: DataFrame) -> DataFrame:
    """Per device: updates, delivered updates, channels, and whether one is open now."""
    ups = updates_flagged.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("updates"), F.count_if(F.col("delivered")).alias("delivered"))
    chans = channels.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("channels"), F.bool_or(F.col("close_seq").isNull()).alias("open_now"))
    return ups.join(chans, "device_id", "full").select(
        "device_id", F.coalesce("updates", F.lit(0)).alias("updates"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"), F.coalesce("channels", F.lit(0)).alias("channels"),
        F.coalesce("open_now", F.lit(False)).alias("open_now"))


def viewer_counts(subscriptions: DataFrame) -> DataFrame:
    """Per device and UTC hour of ``event_ts``: openings and distinct viewers."""
    opens = distinct_events(subscriptions).where(F.col("action") == F.lit(OPEN))
    return opens.groupBy("device_id", utc_hour(F.col("event_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("opens"), F.count_distinct("viewer_id").alias("viewers"))


def disclosures(updates: DataFrame, subscriptions: DataFrame,
                rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK, busy=ordered.CHECK) -> DataFrame:
    """Per ``open`` event: the positions its viewer could see, from the open to the device's next ``close``.

    Updates and events are merged into one order per device and counted by
    running totals, from the front for "how many so far" and from the back for
    "what comes next", so no event is paired with the updates it covers.
    ``busy`` is as in :func:`with_channel`.
    """
    events = (distinct_events(subscriptions).where(F.col("action").isin(OPEN, CLOSE))
              .select("device_id", "seq", F.lit(1).alias("_kind"), "sub_event_id", "action", "viewer_id"))
    ups = updates.select("device_id", "seq", F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("sub_event_id"))
    rows = ups.unionByName(events, allowMissingColumns=True)
    is_update = F.col("_kind") == 0
    forward, keys = ["seq", "_kind", "sub_event_id"], ["device_id"]
    rows = ordered.prefix_within(rows, keys, forward, is_update.cast("long"), "_sent", "sum", True, rows_per_block, busy)
    rows = ordered.prefix_within(rows, keys, forward, F.when(is_update, F.col("seq")), "_last", "max", True,
                                 rows_per_block, busy)
    rows = rows.select("*", *[(-F.col(c)).alias(f"_back_{c}") for c in forward])
    backward = [f"_back_{c}" for c in forward]
    if not isinstance(busy, str) and busy is not None:
        busy = busy.select(*keys, F.transform("_cuts", lambda cut: -cut).alias("_cuts"))
    so_far = [F.col("_sent").alias("sent"), F.col("_last").alias("last")]
    later = {
        "_next": F.when(is_update, F.col("_back_seq")),
        "_close": F.when(F.col("action") == CLOSE, F.struct(F.col("_back_seq").alias("back"),
                                                            F.col("_back_sub_event_id").alias("event"), *so_far)),
        "_end": F.struct(*so_far),
    }
    for name, value in later.items():
        rows = ordered.prefix_within(rows, keys, backward, value, name, "max", True, rows_per_block, busy)
    until = F.when(F.col("_close").isNotNull(), F.struct("_close.sent", "_close.last")).otherwise(F.col("_end"))
    opens = rows.where(F.col("action") == OPEN).withColumn("_until", until)
    positions = F.col("_until.sent") - F.col("_sent")
    return opens.select(
        "sub_event_id", "viewer_id", "device_id", F.col("seq").alias("open_seq"),
        (-F.col("_close.back")).alias("close_seq"), positions.alias("positions"),
        F.when(positions > 0, -F.col("_next")).alias("first_seq"),
        F.when(positions > 0, F.col("_until.last")).alias("last_seq"))


def by_event_time(subscriptions: DataFrame) -> DataFrame:
    """Events ordered by relay clock: ``seq`` becomes ``event_ts`` in microseconds, ties go by seq and event id."""
    return subscriptions.select("device_id", F.unix_micros("event_ts").alias("seq"),
                                F.struct("seq", "sub_event_id").alias("sub_event_id"), "action")
