"""Jobs built on the per-device acceptance rule over the ping archive."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingroute.functions.time import utc_hour_of_ms
from pingroute.operators import acceptance, ordered, tracks
from pingroute.session import fresh_dir
from pingroute.sources import read_table

_log = logging.getLogger(__name__)


def walk_sql(either: bool = False, restart: bool = False) -> str:
    """SQL (DuckDB) that walks each device's arrivals in seq order and gives each its verdict.

    A start row per device (rn 0) holds the saved state when ``restart`` is
    set, else none; each later row is judged against the state carried from
    the row before. Coordinates are compared as text, which tells NaN and -0.0
    apart exactly like the rule.
    """
    same_lat = "coalesce(CAST(n.latitude AS VARCHAR) = CAST(w.s_lat AS VARCHAR), false)"
    same_lon = "coalesce(CAST(n.longitude AS VARCHAR) = CAST(w.s_lon AS VARCHAR), false)"
    if either:
        cases = [("n.latitude IS NULL", "'invalid'", "'null_latitude'"),
                 ("n.longitude IS NULL", "'invalid'", "'null_longitude'"),
                 (f"{same_lat} AND {same_lon}", "'unmoved'", "'both'")]
    else:
        cases = [("n.latitude IS NULL", "'invalid'", "'null_latitude'"),
                 (same_lat, "'unmoved'", "'latitude'"),
                 ("n.longitude IS NULL", "'invalid'", "'null_longitude'"),
                 (same_lon, "'unmoved'", "'longitude'")]
    verdict = " ".join(f"WHEN {c} THEN {v}" for c, v, _ in cases)
    detail = " ".join(f"WHEN {c} THEN {d}" for c, _, d in cases)
    if restart:
        source = """q AS (
  SELECT p.* FROM p LEFT JOIN position_snapshot s USING (device_id)
  WHERE s.last_seq IS NULL OR p.seq > s.last_seq
), starts AS (
  SELECT d.device_id, s.latitude AS s_lat, s.longitude AS s_lon, s.ts_ms AS s_ts, s.device_id IS NOT NULL AS has
  FROM (SELECT DISTINCT device_id FROM q) d LEFT JOIN position_snapshot s USING (device_id)
)"""
    else:
        source = """q AS (SELECT * FROM p), starts AS (
  SELECT DISTINCT device_id, CAST(NULL AS DOUBLE) AS s_lat, CAST(NULL AS DOUBLE) AS s_lon,
         CAST(NULL AS BIGINT) AS s_ts, false AS has FROM q
)"""
    return f"""
WITH RECURSIVE p AS (
  SELECT DISTINCT seq, device_id, latitude, longitude, ts_ms FROM device_pings
), {source}, n AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS rn FROM q
), walk AS (
  SELECT device_id, 0 AS rn, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS verdict,
         CAST(NULL AS VARCHAR) AS detail, CAST(NULL AS BIGINT) AS a_seq, CAST(NULL AS BIGINT) AS a_ts,
         CAST(NULL AS BIGINT) AS s_seq, s_lat, s_lon, s_ts, has
  FROM starts
  UNION ALL
  SELECT device_id, rn, seq, verdict, detail, a_seq, a_ts,
         CASE WHEN verdict IN ('first', 'moved') THEN seq ELSE s_seq END,
         CASE WHEN verdict IN ('first', 'moved') THEN latitude ELSE s_lat END,
         CASE WHEN verdict IN ('first', 'moved') THEN longitude ELSE s_lon END,
         CASE WHEN verdict IN ('first', 'moved') THEN ts_ms ELSE s_ts END,
         has OR verdict = 'first'
  FROM (
    SELECT n.device_id, n.rn, n.seq, n.latitude, n.longitude, n.ts_ms,
           w.s_seq, w.s_lat, w.s_lon, w.s_ts, w.has,
           CASE WHEN w.has THEN w.s_seq END AS a_seq, CASE WHEN w.has THEN w.s_ts END AS a_ts,
           CASE WHEN n.ts_ms IS NULL THEN 'invalid' WHEN NOT w.has THEN 'first'
                WHEN n.ts_ms <= w.s_ts THEN 'stale' {verdict} ELSE 'moved' END AS verdict,
           CASE WHEN n.ts_ms IS NULL THEN 'null_ts' WHEN NOT w.has OR n.ts_ms <= w.s_ts THEN NULL
                {detail} END AS detail
    FROM walk w JOIN n ON n.device_id = w.device_id AND n.rn = w.rn + 1) s
), verdicts AS (
  SELECT w.seq, w.device_id, p.latitude, p.longitude, p.ts_ms, w.verdict, w.detail,
         w.a_seq AS accepted_seq, w.a_ts AS accepted_ts_ms
  FROM walk w JOIN p ON p.seq = w.seq WHERE w.rn > 0
)
"""


VERDICTS_SQL_CTE = walk_sql()

_ACCEPTED_ROWS = """
SELECT seq, device_id, latitude, longitude, ts_ms FROM verdicts WHERE verdict IN ('first', 'moved')"""

LIVE_UPDATES_EITHER_AXIS_SQL = walk_sql(either=True) + _ACCEPTED_ROWS

LOCATION_JOB_RESTART_SQL = walk_sql(restart=True) + _ACCEPTED_ROWS

CLASSIFY_PINGS_SQL = VERDICTS_SQL_CTE + "SELECT seq, device_id, verdict FROM verdicts"

LIVE_UPDATES_SQL = VERDICTS_SQL_CTE + """
SELECT seq, device_id, latitude, longitude, ts_ms FROM verdicts WHERE verdict IN ('first', 'moved')"""

STALE_PINGS_SQL = VERDICTS_SQL_CTE + """
SELECT seq, device_id, ts_ms, accepted_seq, accepted_ts_ms FROM verdicts WHERE verdict = 'stale'"""

UNMOVED_PINGS_SQL = VERDICTS_SQL_CTE + """
SELECT seq, device_id, latitude, longitude, accepted_seq, detail AS axis FROM verdicts WHERE verdict = 'unmoved'"""

INVALID_PINGS_SQL = VERDICTS_SQL_CTE + """
SELECT seq, device_id, detail AS reason FROM verdicts WHERE verdict = 'invalid'"""

LAST_POSITIONS_SQL = VERDICTS_SQL_CTE + """
SELECT seq, device_id, latitude, longitude, ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq DESC) AS r
  FROM verdicts WHERE verdict IN ('first', 'moved')) WHERE r = 1"""

VERDICT_SUMMARY_PER_DEVICE_SQL = VERDICTS_SQL_CTE + """
SELECT device_id, count(*) AS pings,
       count(*) FILTER (WHERE verdict = 'first') AS first,
       count(*) FILTER (WHERE verdict = 'moved') AS moved,
       count(*) FILTER (WHERE verdict = 'stale') AS stale,
       count(*) FILTER (WHERE verdict = 'unmoved') AS unmoved,
       count(*) FILTER (WHERE verdict = 'invalid') AS invalid
FROM verdicts GROUP BY device_id"""

FIRST_PINGS_SQL = """
SELECT seq, device_id, latitude, longitude, ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS r
  FROM device_pings WHERE ts_ms IS NOT NULL) WHERE r = 1"""


def _pings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_pings")


def busy_devices(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """Devices whose pings are too many for one task, told from the stored pings rather than from judged ones.

    The acceptance rule and what follows it can share them, so that the pings are counted once.
    """
    return ordered.busy_keys(_pings(spark, base_dir).select("device_id", "seq"), ["device_id"], ["seq"],
                             ordered.DEFAULT_ROWS_PER_BLOCK, acceptance.SEGMENT_ROWS)


def verdicts(spark: SparkSession, base_dir: str, moved: str = "both", busy=ordered.CHECK) -> DataFrame:
    """Every distinct arrival of the ping archive with its verdict and comparison details."""
    return acceptance.classify_pings(_pings(spark, base_dir), moved=moved, busy=busy)


def classify_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict (first, moved, stale, unmoved, invalid) of every distinct arrival."""
    return verdicts(spark, base_dir).select("seq", "device_id", "verdict")


def live_updates(spark: SparkSession, base_dir: str, busy=ordered.CHECK) -> DataFrame:
    """The pings worth publishing: each device's first ping and every newer ping that moved on both axes.

    ``busy`` may hold the :func:`busy_devices`, if they are known already.
    """
    return acceptance.accepted(verdicts(spark, base_dir, busy=busy))


def live_updates_either_axis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Like live_updates, but a change of either coordinate counts as a move."""
    return acceptance.accepted(verdicts(spark, base_dir, moved="either"))


def first_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first arrival with a timestamp, coordinates unchecked."""
    return acceptance.first_pings(_pings(spark, base_dir))


def stale_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late data: pings no newer than the accepted ping, with the accepted ping they lost to."""
    return (verdicts(spark, base_dir).where(F.col("verdict") == "stale")
            .select("seq", "device_id", "ts_ms", "accepted_seq", "accepted_ts_ms"))


def unmoved_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newer pings that repeat the accepted latitude or longitude, with the axis that repeated."""
    return (verdicts(spark, base_dir).where(F.col("verdict") == "unmoved")
            .select("seq", "device_id", "latitude", "longitude", "accepted_seq", F.col("detail").alias("axis")))


def invalid_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings the rule cannot judge, with the null field that decided it."""
    return (verdicts(spark, base_dir).where(F.col("verdict") == "invalid")
            .select("seq", "device_id", F.col("detail").alias("reason")))


def last_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current position of every device: its last accepted ping."""
    return acceptance.last_positions(verdicts(spark, base_dir))


def verdict_summary_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, arrivals and how many were accepted, stale, unmoved or invalid."""
    return acceptance.verdict_counts(verdicts(spark, base_dir))


TRACK_DISTANCE_PER_DEVICE_SQL = VERDICTS_SQL_CTE + """, u AS (
  SELECT * FROM verdicts WHERE verdict IN ('first', 'moved')
), g AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon FROM u
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
  WINDOW w AS (PARTITION BY device_id ORDER BY seq)
), k AS (
  SELECT device_id, sum(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))) AS km
  FROM g WHERE plat IS NOT NULL GROUP BY device_id
)
SELECT device_id, count(*) AS updates, coalesce(max(k.km), 0.0) AS km
FROM u LEFT JOIN k USING (device_id) GROUP BY device_id"""

DEVICE_BOUNDING_BOXES_SQL = VERDICTS_SQL_CTE + """
SELECT device_id, count(*) AS updates, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon
FROM verdicts WHERE verdict IN ('first', 'moved') AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY device_id"""


def track_distance_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance each device travelled along its published positions."""
    busy = busy_devices(spark, base_dir)
    return tracks.distance_per_device(live_updates(spark, base_dir, busy), busy)


def speed_jumps(spark: SparkSession, base_dir: str, max_kmh: float = 250.0) -> DataFrame:
    """Implausibly fast legs between consecutive published positions."""
    busy = busy_devices(spark, base_dir)
    return tracks.speed_jumps(live_updates(spark, base_dir, busy), max_kmh, busy)


def trip_history(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Trips of every device: when and where each began and ended, and the distance covered."""
    busy = busy_devices(spark, base_dir)
    return tracks.trips(live_updates(spark, base_dir, busy), gap_minutes, busy)


def segment_fold_check(spark: SparkSession, base_dir: str, device_id: str = "hub-0001") -> DataFrame:
    """Accepted updates with one device judged in seq segments, checked against the unsplit rule.

    Every row that only one of the two ways gives is written to a table
    ``differences`` in the run's work folder, and a warning names it.
    """
    pings = _pings(spark, base_dir)
    root = fresh_dir(spark, "segment-check")
    split = ordered.blocks_of(pings.where(F.col("device_id") == F.lit(device_id)), ["device_id"], ["seq"])
    acceptance.accepted(acceptance.classify_pings(pings, busy=split)).write.parquet(os.path.join(root, "updates"))
    updates = spark.read.parquet(os.path.join(root, "updates"))
    acceptance.differences(updates, live_updates(spark, base_dir)).write.parquet(os.path.join(root, "differences"))
    found = spark.read.parquet(os.path.join(root, "differences")).count()
    if found:
        _log.warning("%d rows differ between the split and the unsplit rule: %s/differences", found, root)
    return updates


def device_bounding_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extent of each device's published positions with a usable fix."""
    return tracks.bounding_boxes(live_updates(spark, base_dir))


ACCEPTED_RATE_PER_HOUR_SQL = VERDICTS_SQL_CTE + """
SELECT device_id, make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour, count(*) AS updates
FROM verdicts WHERE verdict IN ('first', 'moved') GROUP BY ALL"""


def accepted_rate_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted updates per device and UTC hour of the device clock.

    Shows which devices flood the relay and when; every accepted update has a
    clock, so every update falls in one hour.
    """
    return (live_updates(spark, base_dir).groupBy("device_id", utc_hour_of_ms(F.col("ts_ms")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("updates")))


SPEED_JUMPS_SQL = VERDICTS_SQL_CTE + """, g AS (
  SELECT device_id, seq AS to_seq, latitude, longitude, ts_ms,
         lag(seq) OVER w AS from_seq, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
         lag(ts_ms) OVER w AS pts
  FROM verdicts WHERE verdict IN ('first', 'moved') AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
  WINDOW w AS (PARTITION BY device_id ORDER BY seq)
), k AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) AS km
  FROM g WHERE from_seq IS NOT NULL
)
SELECT device_id, from_seq, to_seq, km, km / ((CAST(ts_ms AS HUGEINT) - pts) / 3600000.0) AS kmh FROM k
WHERE km / ((CAST(ts_ms AS HUGEINT) - pts) / 3600000.0) > 250"""


TRIP_HISTORY_SQL = VERDICTS_SQL_CTE + """, g AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
         coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS begins
  FROM verdicts WHERE verdict IN ('first', 'moved') AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
  WINDOW w AS (PARTITION BY device_id ORDER BY seq)
), t AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY device_id ORDER BY seq) AS trip,
         CASE WHEN begins THEN 0.0 ELSE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(latitude - plat) / 2), 2)
         + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) END AS leg
  FROM g
)
SELECT device_id, min(seq) AS start_seq, max(seq) AS end_seq, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms,
       arg_min(latitude, seq) AS start_lat, arg_min(longitude, seq) AS start_lon,
       arg_max(latitude, seq) AS end_lat, arg_max(longitude, seq) AS end_lon, count(*) AS updates, sum(leg) AS km
FROM t GROUP BY device_id, trip"""

SEGMENT_FOLD_CHECK_SQL = LIVE_UPDATES_SQL
