"""Jobs over the raw ping topic: decoding, dead letters and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pingroute.operators import decode, messages
from pingroute.sources import read_table

# Topic the tracking job consumes by default.
DEFAULT_TOPIC = "fleet.gps.raw.v2"

ASSIGN_ARRIVAL_ORDER_SQL = """
SELECT msg_id, topic, row_number() OVER (PARTITION BY topic ORDER BY broker_ts, kafka_partition, kafka_offset)
       AS arrival_rank
FROM ping_messages"""

MESSAGE_RESENDS_SQL = """
SELECT topic, arg_min(msg_id, (broker_ts, kafka_partition, kafka_offset)) AS first_msg_id, count(*) AS copies
FROM ping_messages WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, kafka_partition, count(*) AS messages, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM ping_messages GROUP BY topic, kafka_partition"""


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ping_messages")


def decoded_pings(spark: SparkSession, base_dir: str, topic: str | None = DEFAULT_TOPIC,
                  keep: list[str] | None = None) -> DataFrame:
    """Every message of ``topic`` (all topics for None) with its decoded fields and reason."""
    return decode.decode_pings(_messages(spark, base_dir), topic, keep)


def decode_pings(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Typed pings of one topic; a failed message has null fields and names its reason."""
    return decoded_pings(spark, base_dir, topic, ["msg_id"]).select(
        "msg_id", "device_id", "latitude", "longitude", "ts_ms", "reason")


def valid_pings(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded pings only; a message of all-null fields still passes."""
    return decode.valid_pings(decoded_pings(spark, base_dir, topic, ["msg_id"])).select(
        "msg_id", "device_id", "latitude", "longitude", "ts_ms")


def rejected_payloads(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Dead-letter rows: undecodable messages with their text and reason."""
    keep = ["msg_id", "kafka_partition", "kafka_offset"]
    return decode.rejected_payloads(decoded_pings(spark, base_dir, topic, keep)).select(
        "msg_id", "kafka_partition", "kafka_offset", "text", "reason")


def decode_binary_messages(spark: SparkSession, base_dir: str,
                           schema: T.StructType = decode.PING_MESSAGE_SCHEMA) -> DataFrame:
    """Decode every message value into a record of ``schema``, with a failure reason."""
    decoded = decode.decode_records(_messages(spark, base_dir), "value", schema)
    return decoded.select("msg_id", "topic", "record", "reason")


def decode_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly decode health per topic: messages per outcome (ok or failure reason)."""
    return decode.decode_outcomes(decoded_pings(spark, base_dir, None, ["topic", "broker_ts"])).select(
        "topic", "hour", "outcome", "messages")


def unknown_field_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema drift: unexpected top-level keys per topic and how many messages carry them."""
    return decode.unknown_field_names(_messages(spark, base_dir))


def message_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-identical values that arrived more than once on one topic."""
    return messages.resends(_messages(spark, base_dir))


def partition_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets and broker times covered by each topic partition."""
    return messages.partition_ranges(_messages(spark, base_dir))


def assign_arrival_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """One arrival order per topic over all partitions."""
    return messages.arrival_rank(_messages(spark, base_dir))


def device_partition_spread(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Devices whose messages land on more than one partition."""
    return messages.partition_spread(decoded_pings(spark, base_dir, topic, ["kafka_partition"]))


def message_key_mismatch(spark: SparkSession, base_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed messages whose key disagrees with the device id inside the payload."""
    return messages.key_mismatch(decoded_pings(spark, base_dir, topic, ["msg_id", "msg_key"]))
