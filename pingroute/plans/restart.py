"""Jobs that resume tracking from the saved per-device positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingroute.operators import acceptance, snapshot
from pingroute.plans.tracking import LOCATION_JOB_RESTART_SQL, walk_sql
from pingroute.sources import read_table

_MERGED = walk_sql(restart=True) + """, newest AS (
  SELECT device_id, arg_max(latitude, seq) AS n_lat, arg_max(longitude, seq) AS n_lon, arg_max(ts_ms, seq) AS n_ts
  FROM verdicts WHERE verdict IN ('first', 'moved') GROUP BY device_id
), seen AS (
  SELECT device_id, max(seq) AS n_last FROM device_pings GROUP BY device_id
), merged AS (
  SELECT device_id,
         CASE WHEN n.device_id IS NOT NULL THEN n_lat ELSE o.latitude END AS latitude,
         CASE WHEN n.device_id IS NOT NULL THEN n_lon ELSE o.longitude END AS longitude,
         CASE WHEN n.device_id IS NOT NULL THEN n_ts ELSE o.ts_ms END AS ts_ms,
         greatest(o.last_seq, seen.n_last) AS last_seq
  FROM (SELECT device_id, latitude, longitude, ts_ms, last_seq FROM position_snapshot) o
  FULL JOIN newest n USING (device_id) LEFT JOIN seen USING (device_id)
)
"""

MERGE_POSITION_SNAPSHOT_SQL = _MERGED + "SELECT device_id, latitude, longitude, ts_ms, last_seq FROM merged"

POSITION_CHANGES_SQL = _MERGED + """
SELECT m.device_id, CASE WHEN o.device_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.ts_ms AS old_ts_ms, m.ts_ms AS new_ts_ms
FROM merged m LEFT JOIN position_snapshot o USING (device_id)
WHERE o.device_id IS NULL
   OR CAST(m.latitude AS VARCHAR) IS DISTINCT FROM CAST(o.latitude AS VARCHAR)
   OR CAST(m.longitude AS VARCHAR) IS DISTINCT FROM CAST(o.longitude AS VARCHAR)
   OR m.ts_ms IS DISTINCT FROM o.ts_ms"""


def _inputs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "device_pings"), read_table(spark, base_dir, "position_snapshot")


def location_job_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted updates after a restart: saved devices resume from their snapshot row."""
    pings, saved = _inputs(spark, base_dir)
    return acceptance.accepted(snapshot.resume(pings, saved))


def merge_position_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next position snapshot: newly applied pings folded into the saved state."""
    pings, saved = _inputs(spark, base_dir)
    return snapshot.merge(saved, snapshot.resume(pings, saved), pings)


def position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices inserted or moved by the snapshot merge."""
    pings, saved = _inputs(spark, base_dir)
    return snapshot.changes(saved, snapshot.merge(saved, snapshot.resume(pings, saved), pings))


def save_merged_snapshot(spark: SparkSession, base_dir: str, root: str) -> str:
    """Merge newly applied pings into the saved positions and publish the result as a new version.

    Readers of ``root`` keep seeing the previous version until the new one is
    completely written (see :func:`pingroute.operators.snapshot.save_snapshot`).
    Returns the new version's folder.
    """
    return snapshot.save_snapshot(spark, merge_position_snapshot(spark, base_dir), root)
