"""Jobs over the typed ping archive: activity, clocks, duplicates, sessions and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingroute.operators import archive, readings
from pingroute.session import fresh_dir
from pingroute.sources import read_table

_ARRIVALS = "a AS (SELECT DISTINCT * FROM device_pings)"

DEVICE_ARRIVAL_ORDER_SQL = """
SELECT seq, device_id, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS device_rank
FROM (SELECT DISTINCT seq, device_id FROM device_pings)"""

DEVICE_ACTIVITY_DAILY_SQL = "WITH " + _ARRIVALS + """
SELECT device_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS pings,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM a GROUP BY ALL"""

TOP_BUSY_DEVICES_SQL = "WITH " + _ARRIVALS + """
SELECT CAST(row_number() OVER (ORDER BY pings DESC, encode(device_id)) AS INTEGER) AS rank, device_id, pings,
       pings / (SELECT count(*) FROM a) AS share
FROM (SELECT device_id, count(*) AS pings FROM a GROUP BY device_id)
ORDER BY pings DESC, encode(device_id) LIMIT 10"""

LATE_PING_REPORT_SQL = "WITH " + _ARRIVALS + """
SELECT seq, device_id, ts_ms, behind_ms FROM (
  SELECT *, max(ts_ms) OVER (PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - ts_ms AS behind_ms
  FROM a WHERE ts_ms IS NOT NULL) WHERE behind_ms >= 60000"""

CLOCK_ANOMALIES_SQL = "WITH " + _ARRIVALS + """
SELECT seq, device_id, ts_ms, received_at, kind FROM (
  SELECT *, CASE WHEN ts_ms > epoch_us(received_at) // 1000 + 86400000 THEN 'future'
                 WHEN ts_ms < epoch_us(received_at) // 1000 - 2592000000 THEN 'past' END AS kind
  FROM a WHERE ts_ms IS NOT NULL) WHERE kind IS NOT NULL"""

_READINGS = """, r AS (
  SELECT *, CAST(latitude AS VARCHAR) AS lat_t, CAST(longitude AS VARCHAR) AS lon_t FROM a
), f AS (
  SELECT *, min(seq) OVER (PARTITION BY device_id, ts_ms, lat_t, lon_t) AS first_seq FROM r
)"""

RETRY_COPIES_SQL = "WITH " + _ARRIVALS + _READINGS + """
SELECT seq, device_id, first_seq FROM f WHERE seq > first_seq"""

DEDUPE_READINGS_SQL = "WITH " + _ARRIVALS + _READINGS + """
SELECT seq, device_id, latitude, longitude, ts_ms, received_at FROM f WHERE seq = first_seq"""

DEVICE_SESSIONS_SQL = "WITH " + _ARRIVALS + """, g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(received_at) - epoch_us(prev) > 30 * 60000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY received_at, seq) AS s
  FROM (SELECT *, lag(received_at) OVER (PARTITION BY device_id ORDER BY received_at, seq) AS prev FROM a))
SELECT device_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS pings
FROM g GROUP BY device_id, s"""

DWELL_PERIODS_SQL = "WITH " + _ARRIVALS + """, v AS (
  SELECT *, ts_ms IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
            AND NOT isnan(longitude) AS ok FROM a
), l AS (
  SELECT *, lag(ok) OVER w AS pok, lag(CAST(latitude AS VARCHAR)) OVER w AS plat,
         lag(CAST(longitude AS VARCHAR)) OVER w AS plon
  FROM v WINDOW w AS (PARTITION BY device_id ORDER BY seq)
), s AS (
  SELECT *, sum(CASE WHEN ok AND NOT (coalesce(pok, false) AND CAST(latitude AS VARCHAR) = plat
                                      AND CAST(longitude AS VARCHAR) = plon) THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY seq) AS run
  FROM l
)
SELECT device_id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS pings, min(ts_ms) AS start_ts_ms,
       max(ts_ms) AS end_ts_ms
FROM s WHERE ok GROUP BY device_id, run HAVING count(*) >= 3 AND max(ts_ms) - min(ts_ms) >= 300000"""

COORDINATE_QUALITY_REPORT_SQL = "WITH " + _ARRIVALS + """
SELECT device_id, count(*) AS pings,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coord,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (isnan(latitude) OR isnan(longitude)))
    AS nan_coord,
  count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_fix,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
                   AND NOT isnan(longitude) AND (abs(latitude) > 90 OR abs(longitude) > 180)) AS out_of_range,
  count(*) FILTER (WHERE ts_ms IS NULL) AS null_ts
FROM a GROUP BY device_id"""

GRID_CELL_HEATMAP_SQL = "WITH " + _ARRIVALS + """
SELECT date_trunc('hour', received_at) AS hour, CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 100) AS INTEGER) AS cell_lon, count(*) AS pings, count(DISTINCT device_id) AS devices
FROM a WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL"""


def _pings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_pings")


def device_arrival_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each arrival numbered within its device in seq order."""
    return archive.arrival_rank(_pings(spark, base_dir))


def device_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals per device and UTC day, with the first and last ingest time."""
    return archive.activity_daily(_pings(spark, base_dir))


def hourly_active_devices_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals and an approximate count of reporting devices per UTC hour."""
    return archive.hourly_active_devices(_pings(spark, base_dir))


def top_busy_devices(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k devices with most arrivals and their share of all arrivals."""
    return archive.busiest_devices(_pings(spark, base_dir), k)


def report_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50 / p99 per device of ingest time minus device clock."""
    return archive.lag_quantiles(_pings(spark, base_dir))


def late_ping_report(spark: SparkSession, base_dir: str, min_behind_ms: int = 60_000) -> DataFrame:
    """Arrivals behind an earlier, newer reading of their device."""
    return archive.late_pings(_pings(spark, base_dir), min_behind_ms)


def clock_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals whose device clock is far ahead of or far behind ingest time."""
    return archive.clock_anomalies(_pings(spark, base_dir))


def retry_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals repeating an earlier reading under a later seq."""
    return archive.retry_copies(_pings(spark, base_dir))


def dedupe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive without reloaded rows and producer retries: first arrival of each reading."""
    return archive.dedupe_readings(_pings(spark, base_dir))


def device_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Reporting sessions per device: ingest times at most gap_minutes apart."""
    return archive.sessions(_pings(spark, base_dir), gap_minutes)


def dwell_periods(spark: SparkSession, base_dir: str, min_ms: int = 300_000) -> DataFrame:
    """Stops: runs of identical positions lasting at least min_ms."""
    return archive.dwell_periods(_pings(spark, base_dir), min_ms)


def coordinate_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device counts of missing, NaN, zero and out-of-range coordinates and missing clocks."""
    return archive.coordinate_quality(_pings(spark, base_dir))


def grid_cell_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly arrivals and devices per 0.01 degree grid cell."""
    return archive.grid_heatmap(_pings(spark, base_dir))


def device_id_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids that differ only by case or surrounding white space."""
    return archive.id_variants(_pings(spark, base_dir))


DEVICE_ID_VARIANTS_SQL = """
SELECT norm_id, count(DISTINCT device_id) AS variants, count(DISTINCT seq) AS pings
FROM (SELECT seq, device_id, lower(regexp_replace(device_id, '^\\s+|\\s+$', '', 'g')) AS norm_id FROM device_pings)
GROUP BY norm_id HAVING count(DISTINCT device_id) >= 2"""


def write_deduped_archive(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the archive without reloaded rows and producer retries as a new table."""
    dedupe_readings(spark, base_dir).write.mode("errorifexists").parquet(path)


def ping_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed ping archive built from all raw topics: distinct readings, unusable messages set aside."""
    root = fresh_dir(spark, "ping-archive")
    readings.load_messages(spark, read_table(spark, base_dir, "ping_messages"), root)
    return readings.read_archive(spark, root)
