"""The whole tracking job in batch: raw topic messages to addressed JSON updates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingroute.functions.payload import sse_frame
from pingroute.operators import acceptance, channels, decode, delivery
from pingroute.operators.messages import ARRIVAL_ORDER
from pingroute.plans.messages import DEFAULT_TOPIC
from pingroute.session import fresh_dir, stored
from pingroute.sources import read_table


def tracking_job(messages: DataFrame, topic: str = DEFAULT_TOPIC,
                 base_url: str = delivery.DEFAULT_BASE_URL) -> tuple[DataFrame, DataFrame]:
    """(updates, dead letters) of one topic's stored messages.

    Messages are decoded with the fixed ping schema; failures become dead
    letters. Decoded pings are judged per device in arrival order (broker
    time, partition, offset); a ping without a device id is invalid and
    dropped. Accepted pings become ``msg_id, device_id, endpoint, payload``.
    The decoded messages are kept in the work folder, so that each is parsed
    once. :mod:`pingroute.streaming.job` runs the same job on a stream.
    """
    decoded = stored(decode.decode_pings(messages, topic, ["msg_id", *ARRIVAL_ORDER]), "decoded")
    dead = decode.rejected_payloads(decoded).select("msg_id", "kafka_partition", "kafka_offset", "text", "reason")
    verdicts = acceptance.classify_pings(decode.message_pings(decoded), order=ARRIVAL_ORDER)
    updates = delivery.route_by_device(delivery.encode_updates(acceptance.accepted(verdicts)), base_url)
    return updates.select(F.col("seq").alias("msg_id"), "device_id", "endpoint", "payload"), dead


def run_tracking_job(spark: SparkSession, messages_path: str, updates_path: str, dead_letter_path: str,
                     topic: str = DEFAULT_TOPIC, base_url: str = delivery.DEFAULT_BASE_URL) -> None:
    """Read raw messages from Parquet, write the addressed updates and the dead letters as tables."""
    updates, dead = tracking_job(spark.read.parquet(messages_path), topic, base_url)
    dead.write.mode("errorifexists").parquet(dead_letter_path)
    updates.write.mode("errorifexists").parquet(updates_path)


def location_job(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC,
                 base_url: str = delivery.DEFAULT_BASE_URL) -> DataFrame:
    """Addressed JSON updates of the raw topic under ``base_dir``."""
    updates, _ = tracking_job(read_table(spark, base_dir, "ping_messages"), topic, base_url)
    return updates


def viewer_job(messages: DataFrame, subscriptions: DataFrame, topic: str = DEFAULT_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(viewer frames, dead letters): the topic's updates that reached an open channel, by broker and relay clock.

    On equal times the ping came first. Frames are ``msg_id, device_id,
    broker_ts, frame``, one per delivered update however many viewers watch.
    """
    updates, dead = tracking_job(messages, topic)
    times = messages.where(F.col("topic") == F.lit(topic)).select("msg_id", "broker_ts")
    timed = updates.join(times, "msg_id").select(
        "msg_id", "device_id", "payload", "broker_ts", F.unix_micros("broker_ts").alias("seq"))
    intervals = channels.channel_intervals(channels.by_event_time(subscriptions))
    seen = channels.gate_by_channel(stored(timed, "updates"), intervals)
    return seen.select("msg_id", "device_id", "broker_ts", sse_frame(F.col("payload")).alias("frame")), dead


def run_viewer_job(spark: SparkSession, base_dir: str, feed_path: str, dead_letter_path: str,
                   topic: str = DEFAULT_TOPIC) -> None:
    """Write the feeds, in arrival order within each device, and the undecodable messages with their reasons."""
    messages = read_table(spark, base_dir, "ping_messages")
    feed, dead = viewer_job(messages, read_table(spark, base_dir, "subscriptions"), topic)
    dead.write.mode("errorifexists").parquet(dead_letter_path)
    order = ["device_id", "broker_ts", "kafka_partition", "kafka_offset"]
    places = messages.where(F.col("topic") == F.lit(topic)).select("msg_id", "kafka_partition", "kafka_offset")
    (feed.join(places, "msg_id").repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").parquet(feed_path))


def topic_to_viewer_job(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """From raw topic messages and viewer events to the frames that each device's viewers receive."""
    root = fresh_dir(spark, "viewer-job")
    feed, dead = os.path.join(root, "feed"), os.path.join(root, "dead_letters")
    run_viewer_job(spark, base_dir, feed, dead, topic)
    return spark.read.parquet(feed).select("msg_id", "device_id", "broker_ts", "frame")
