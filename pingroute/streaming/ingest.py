"""Landing the raw ping topic as text, restartable without loss or repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pingroute.functions.text import utf8_text


def landed_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` as ``msg_id, kafka_partition, kafka_offset, broker_ts, text``; key ignored."""
    return (messages.where(F.col("topic") == F.lit(topic))
            .select("msg_id", "kafka_partition", "kafka_offset", "broker_ts", utf8_text(F.col("value")).alias("text")))


def start_ingest(messages: DataFrame, topic: str, landing_path: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Append the topic's messages to a Parquet landing table.

    The file sink commits each micro-batch together with its source offsets in
    the checkpoint, so a restart resumes after the last committed batch and a
    message lands exactly once.
    """
    writer = (landed_messages(messages, topic).writeStream.format("parquet").outputMode("append")
              .option("path", landing_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
