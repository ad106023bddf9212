"""Saved per-device state: resuming from it, merging new pings into it, and replacing it safely."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingroute.functions.doubles import same_double
from pingroute.operators import acceptance
from pingroute.sources.files import read_text, replace_text

SNAPSHOT_COLUMNS = ["device_id", "latitude", "longitude", "ts_ms", "last_seq"]


def resume(pings: DataFrame, snapshot: DataFrame, moved: str = "both") -> DataFrame:
    """Verdicts of the pings not yet applied, each device starting from its saved accepted ping."""
    return acceptance.classify_pings(pings, moved=moved, start=snapshot.select(*SNAPSHOT_COLUMNS))


def merge(snapshot: DataFrame, verdicts: DataFrame, pings: DataFrame) -> DataFrame:
    """The next snapshot: each device's latest accepted ping (old or new) and its last applied seq.

    ``verdicts`` is the output of :func:`resume` over ``pings``. Devices without
    a new accepted ping keep their saved position; ``last_seq`` becomes the
    larger of the saved one and the device's largest seq.
    """
    newest = acceptance.last_positions(verdicts).select(
        "device_id", F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"),
        F.col("ts_ms").alias("n_ts"), F.lit(True).alias("_new"))
    seen = pings.groupBy("device_id").agg(F.max("seq").alias("n_last"))
    old = snapshot.select(*SNAPSHOT_COLUMNS)
    merged = old.join(newest, "device_id", "full").join(seen, "device_id", "left")
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    return merged.select(
        "device_id",
        F.when(is_new, F.col("n_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(is_new, F.col("n_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(is_new, F.col("n_ts")).otherwise(F.col("ts_ms")).alias("ts_ms"),
        F.greatest(F.col("last_seq"), F.col("n_last")).alias("last_seq"))


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Devices inserted into, or moved within, the new snapshot compared with the old one."""
    o = old.select("device_id", F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"),
                   F.col("ts_ms").alias("old_ts_ms"), F.lit(True).alias("_old"))
    joined = new.join(o, "device_id", "left")
    unchanged = (same_double(F.col("latitude"), F.col("o_lat")) & same_double(F.col("longitude"), F.col("o_lon"))
                 & F.col("ts_ms").eqNullSafe(F.col("old_ts_ms")))
    change = F.when(F.col("_old").isNull(), F.lit("insert")).when(~unchanged, F.lit("update"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("device_id", "change", "old_ts_ms", F.col("ts_ms").alias("new_ts_ms")))


CURRENT_POINTER = "_CURRENT"


def save_snapshot(spark: SparkSession, snapshot: DataFrame, root: str) -> str:
    """Write ``snapshot`` as a new version under ``root`` and switch readers to it atomically.

    The rows go to a fresh ``v-<id>`` folder; only after that write has
    completed is the one-line pointer file replaced (written beside it, then
    renamed over it), so readers see either the whole old snapshot or the
    whole new one. Old versions are left in place.
    """
    version = f"v-{uuid.uuid4().hex}"
    snapshot.write.mode("errorifexists").parquet(os.path.join(root, version))
    replace_text(spark, os.path.join(root, CURRENT_POINTER), version)
    return os.path.join(root, version)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot version the pointer under ``root`` names."""
    version = read_text(spark, os.path.join(root, CURRENT_POINTER)).strip()
    return spark.read.parquet(os.path.join(root, version))
