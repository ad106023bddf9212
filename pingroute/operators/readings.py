"""The typed archive of distinct readings, loaded from raw messages portion by portion.

The archive folder holds three tables, and a load only appends to them:

* ``readings``: one row per reading, divided by UTC day;
* ``replaced``: ids of rows whose reading turned up in an earlier message later on;
* ``set_aside``: messages that cannot be used, with the reason.

:func:`read_archive` leaves the replaced rows out. Loading the same messages
again appends nothing, and neither the order nor the size of the portions changes
the result. A load that stopped half-way is completed by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingroute.functions.time import utc_day
from pingroute.operators.decode import decode_pings, rejected_payloads, valid_pings
from pingroute.session import stored
from pingroute.sources.files import exists

COLUMNS = ["msg_id", "topic", "device_id", "latitude", "longitude", "ts_ms", "received_at", "day"]
PLACE = ["kafka_partition", "kafka_offset"]
SCHEMA = ("msg_id bigint, topic string, device_id string, latitude double, longitude double, ts_ms bigint, "
          "received_at timestamp, kafka_partition int, kafka_offset bigint, day date")
#: Earlier messages come first.
ORDER = ["received_at", "topic", *PLACE, "msg_id"]


def reading_key() -> Column:
    """Equal for rows that hold the same reading: coordinates by their exact text, nulls equal to nulls."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("latitude", "longitude", "ts_ms")]
    return F.struct("device_id", *parts)


def earliest(readings: DataFrame) -> DataFrame:
    """Of every distinct reading the row of its earliest message."""
    row = F.struct(*[F.col(c) for c in readings.columns])
    return readings.groupBy(reading_key().alias("_key")).agg(F.min_by(row, F.struct(*ORDER)).alias("r")).select("r.*")


def _stored_readings(spark: SparkSession, root: str) -> DataFrame | None:
    if not exists(spark, os.path.join(root, "readings")):
        return None
    rows = spark.read.schema(SCHEMA).parquet(os.path.join(root, "readings"))
    if exists(spark, os.path.join(root, "replaced")):
        rows = rows.join(spark.read.parquet(os.path.join(root, "replaced")), "msg_id", "left_anti")
    return rows


def load_messages(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Add a portion of raw messages, of any topics, to the archive under ``root``."""
    decoded = stored(decode_pings(messages, None, ["msg_id", "topic", "broker_ts", *PLACE]), "decoded")
    no_device = F.col("device_id").isNull()
    aside = (rejected_payloads(decoded).unionByName(
        valid_pings(decoded).where(no_device).withColumn("reason", F.lit("null_device")))
        .select("msg_id", "topic", *PLACE, "broker_ts", "text", "reason"))
    if exists(spark, os.path.join(root, "set_aside")):
        known = spark.read.parquet(os.path.join(root, "set_aside")).select("msg_id")
        aside = aside.join(known, "msg_id", "left_anti")
    aside.write.mode("append").parquet(os.path.join(root, "set_aside"))

    new = earliest(valid_pings(decoded).where(~no_device).select(
        "msg_id", "topic", "device_id", "latitude", "longitude", "ts_ms", F.col("broker_ts").alias("received_at"),
        utc_day(F.col("broker_ts")).alias("day"), *PLACE))
    old = _stored_readings(spark, root)
    if old is None:
        _append(new, root)
        return
    keyed = new.select(reading_key().alias("_key")).distinct()
    matching = old.withColumn("_key", reading_key()).join(keyed, "_key", "left_semi").drop("_key")
    matching = stored(matching, "matching")
    best = stored(earliest(matching.unionByName(new)), "earliest")
    _append(best.join(matching.select("msg_id"), "msg_id", "left_anti"), root)
    (matching.select("msg_id").join(best.select("msg_id"), "msg_id", "left_anti")
     .write.mode("append").parquet(os.path.join(root, "replaced")))


def _append(readings: DataFrame, root: str) -> None:
    # Ranges of days and times give every day few files and split a day with very many readings.
    (readings.repartitionByRange("day", "received_at").write.mode("append").partitionBy("day")
     .parquet(os.path.join(root, "readings")))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive's readings, each from its earliest message so far."""
    return _stored_readings(spark, root).select(*COLUMNS)
