"""Devices silenced by one reading with a far-future clock, and the saved state that frees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute import schemas
from pingroute.operators import acceptance, ordered
from pingroute.operators.playback import clock_ahead
from pingroute.session import stored


def _runs(pings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The accepted pings, the blocked devices, and the pings these get accepted without clocks that are ahead."""
    # Both runs of the rule split the same busy devices.
    busy = ordered.busy_keys(pings, ["device_id"], ["seq"], block_rows=acceptance.SEGMENT_ROWS)
    accepted = stored(acceptance.accepted(acceptance.classify_pings(pings, busy=busy)), "accepted")
    ahead = pings.where(clock_ahead()).select("device_id", "seq").distinct()
    blocked = stored(_latest(accepted).select("device_id", "seq", "ts_ms").join(ahead, ["device_id", "seq"]), "blocked")
    real = pings.where(~F.coalesce(clock_ahead(), F.lit(False))).join(blocked.select("device_id"), "device_id", "left_semi")
    return accepted, blocked, stored(acceptance.accepted(acceptance.classify_pings(real, busy=busy)), "freed")


def _latest(accepted: DataFrame) -> DataFrame:
    """Each device's accepted ping that arrived last."""
    return accepted.groupBy("device_id").agg(F.max_by(F.struct(*schemas.PING_COLUMNS), "seq").alias("p")).select("p.*")


def free_blocked_devices(pings: DataFrame) -> DataFrame:
    """One row per device whose last accepted ping has a clock far ahead, so that its real pings count as stale.

    ``missed`` pings would be accepted without such clocks; the last of them is the state that frees the device.
    """
    accepted, blocked, freed = _runs(pings)
    missed = freed.join(accepted.select("device_id", "seq"), ["device_id", "seq"], "left_anti").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("missed"))
    state = _latest(freed).withColumnRenamed("seq", "free_seq")
    seen = pings.join(blocked.select("device_id"), "device_id", "left_semi").groupBy("device_id").agg(F.max("seq").alias("last_seq"))
    return (blocked.withColumnsRenamed({"seq": "blocked_seq", "ts_ms": "blocked_ts_ms"})
            .join(missed, "device_id", "left").join(state, "device_id", "left").join(seen, "device_id")
            .select("device_id", "blocked_seq", "blocked_ts_ms", F.coalesce("missed", F.lit(0).cast("long")).alias("missed"),
                    "free_seq", "latitude", "longitude", "ts_ms", "last_seq"))


def freed_snapshot(pings: DataFrame) -> DataFrame:
    """Positions of all devices for a restart: blocked devices get their freed state, and no row where there is none."""
    accepted, blocked, freed = _runs(pings)
    positions = _latest(accepted).join(blocked.select("device_id"), "device_id", "left_anti").unionByName(_latest(freed))
    seen = pings.groupBy("device_id").agg(F.max("seq").alias("last_seq"))
    return positions.drop("seq").join(seen, "device_id")
