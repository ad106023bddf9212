"""Approximate numbers of active devices, from small summaries that are stored once an hour of pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingroute.functions.time import utc_hour

#: Size of a summary as a power of two; its estimates are off by 0.8 % in general, and exact for few devices.
_SUMMARY_BITS = 14
HOURLY = "hour timestamp, devices binary"


def add_hours(pings: DataFrame, path: str) -> None:
    """Add the summaries of a portion of pings to the table at ``path``; portions may share hours, overlap and repeat."""
    hourly = pings.groupBy(utc_hour(F.col("received_at")).alias("hour")).agg(
        F.hll_sketch_agg("device_id", F.lit(_SUMMARY_BITS)).alias("devices"))
    hourly.write.mode("append").parquet(path)


def active_devices(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct devices per hour, day and week (from Monday) in UTC, from the stored summaries."""
    hour = F.unix_seconds("hour")
    day = F.floor(hour / 86400)
    monday = day - F.pmod(day + 3, F.lit(7))  # the epoch began on a Thursday
    periods = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), start.cast("long").alias("start")) for level, start in (
        ("hour", hour), ("day", day * 86400), ("week", monday * 86400))])).alias("period")
    return (spark.read.schema(HOURLY).parquet(path).select(periods, "devices").groupBy("period.level", "period.start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"))
            .select("level", F.timestamp_seconds("start").alias("period_start"), "approx_devices"))
