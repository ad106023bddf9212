"""Track metrics over published positions (the accepted updates of each device).

Every metric reads the updates once. The position before an update is found by
:mod:`pingroute.operators.ordered`, which splits the history of a busy device;
``busy`` may hold the busy keys of a stored table that covers the updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute.functions.geo import haversine_km, usable_fix
from pingroute.operators import ordered

MS_PER_HOUR = 3_600_000.0
MS_PER_MINUTE = 60_000
FIX = ["seq", "latitude", "longitude", "ts_ms"]


def _with_legs(updates: DataFrame, busy) -> DataFrame:
    """Updates with ``usable``, ``_from`` (the usable update before) and the ``km`` between the two."""
    usable = usable_fix(F.col("latitude"), F.col("longitude"))
    rows = ordered.prefix_within(updates.select("device_id", *FIX), ["device_id"], ["seq"],
                                 F.when(usable, F.struct(*FIX)), "_from", "max", False, busy=busy)
    km = haversine_km(F.col("_from.latitude"), F.col("_from.longitude"), F.col("latitude"), F.col("longitude"))
    return rows.select("*", usable.alias("usable"), F.when(usable & F.col("_from").isNotNull(), km).alias("km"))


def distance_per_device(updates: DataFrame, busy=ordered.CHECK) -> DataFrame:
    """Per device with an update: all updates and the km travelled between usable ones."""
    return _with_legs(updates, busy).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("updates"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"))


def trips(updates: DataFrame, gap_minutes: int = 30, busy=ordered.CHECK) -> DataFrame:
    """Runs of usable updates whose clocks are at most ``gap_minutes`` apart, with their ends and length.

    A parked device gives no updates, so a stop longer than the gap ends a trip.
    """
    rows = _with_legs(updates, busy).where("usable")
    pause = F.try_subtract(F.col("ts_ms"), F.col("_from.ts_ms"))
    # A pause too long for a bigint is null here, as is the one before the first update.
    begins = F.coalesce(pause > F.lit(gap_minutes * MS_PER_MINUTE), F.lit(True))
    rows = rows.withColumn("_begins", begins)
    rows = ordered.prefix_within(rows, ["device_id"], ["seq"], F.col("_begins").cast("long"), "_trip", busy=busy)
    first, last = F.min(F.struct(*FIX)), F.max(F.struct(*FIX))
    found = rows.groupBy("device_id", "_trip").agg(
        first.alias("a"), last.alias("z"), F.count(F.lit(1)).alias("updates"),
        F.coalesce(F.sum(F.when(~F.col("_begins"), F.col("km"))), F.lit(0.0)).alias("km"))
    return found.select(
        "device_id", F.col("a.seq").alias("start_seq"), F.col("z.seq").alias("end_seq"),
        F.col("a.ts_ms").alias("start_ts_ms"), F.col("z.ts_ms").alias("end_ts_ms"),
        F.col("a.latitude").alias("start_lat"), F.col("a.longitude").alias("start_lon"),
        F.col("z.latitude").alias("end_lat"), F.col("z.longitude").alias("end_lon"), "updates", "km")


def speed_jumps(updates: DataFrame, max_kmh: float = 250.0, busy=ordered.CHECK) -> DataFrame:
    """Legs between consecutive usable updates faster than ``max_kmh``."""
    legs = _with_legs(updates, busy).where(F.col("km").isNotNull())
    # Clocks at both ends of the range are further apart than a bigint can say.
    pause = F.coalesce(F.try_subtract("ts_ms", "_from.ts_ms").cast("double"),
                       F.col("ts_ms").cast("double") - F.col("_from.ts_ms").cast("double"))
    kmh = F.col("km") / (pause / F.lit(MS_PER_HOUR))
    return (legs.withColumn("kmh", kmh).where(F.col("kmh") > F.lit(max_kmh))
            .select("device_id", F.col("_from.seq").alias("from_seq"), F.col("seq").alias("to_seq"), "km", "kmh"))


def bounding_boxes(updates: DataFrame) -> DataFrame:
    """Per device: usable updates and the extent of their coordinates."""
    usable = updates.where(usable_fix(F.col("latitude"), F.col("longitude")))
    return usable.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("updates"), F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))
