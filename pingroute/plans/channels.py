"""Jobs of the relay: viewer channels, gating of updates and the per-device feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingroute import schemas
from pingroute.operators import acceptance, channels, ordered, receipts
from pingroute.plans.tracking import VERDICTS_SQL_CTE, live_updates
from pingroute.sources import read_table

CHANNELS_SQL_CTE = """
ev AS (
  SELECT DISTINCT sub_event_id, seq, device_id, action FROM subscriptions WHERE action IN ('open', 'close')
), chg AS (
  SELECT * FROM (SELECT *, lag(action, 1, 'close') OVER (PARTITION BY device_id ORDER BY seq, sub_event_id) AS was
                 FROM ev) WHERE action <> was
), channels AS (
  SELECT device_id, seq AS open_seq, close_seq FROM (
    SELECT *, lead(seq) OVER (PARTITION BY device_id ORDER BY seq, sub_event_id) AS close_seq FROM chg)
  WHERE action = 'open'
)"""

CHANNEL_INTERVALS_SQL = "WITH " + CHANNELS_SQL_CTE + " SELECT device_id, open_seq, close_seq FROM channels"

_UPDATES_AND_CHANNELS = VERDICTS_SQL_CTE + """, updates AS (
  SELECT seq, device_id, latitude, longitude, ts_ms FROM verdicts WHERE verdict IN ('first', 'moved')
), """ + CHANNELS_SQL_CTE + """, delivered AS (
  SELECT u.* FROM updates u SEMI JOIN channels c ON u.device_id = c.device_id AND u.seq > c.open_seq
         AND (c.close_seq IS NULL OR u.seq <= c.close_seq)
)
"""

GATE_BY_CHANNEL_SQL = _UPDATES_AND_CHANNELS + "SELECT * FROM delivered"

UNDELIVERED_UPDATES_SQL = _UPDATES_AND_CHANNELS + "SELECT * FROM updates ANTI JOIN delivered USING (seq)"

CHANNEL_COVERAGE_PER_DEVICE_SQL = _UPDATES_AND_CHANNELS + """
SELECT device_id, coalesce(u.updates, 0) AS updates, coalesce(d.delivered, 0) AS delivered,
       coalesce(c.channels, 0) AS channels, coalesce(c.open_now, false) AS open_now
FROM (SELECT device_id, count(*) AS updates FROM updates GROUP BY device_id) u
FULL JOIN (SELECT device_id, count(*) AS delivered FROM delivered GROUP BY device_id) d USING (device_id)
FULL JOIN (SELECT device_id, count(*) AS channels, bool_or(close_seq IS NULL) AS open_now
           FROM channels GROUP BY device_id) c USING (device_id)"""

POSITION_AT_OPEN_SQL = _UPDATES_AND_CHANNELS + """
SELECT c.device_id, c.open_seq, u.seq, u.latitude, u.longitude, u.ts_ms
FROM channels c LEFT JOIN (
  SELECT c2.device_id, c2.open_seq, max(u2.seq) AS best FROM (SELECT DISTINCT device_id, open_seq FROM channels) c2
  JOIN updates u2 ON u2.device_id = c2.device_id AND u2.seq <= c2.open_seq GROUP BY ALL) b
  ON b.device_id = c.device_id AND b.open_seq = c.open_seq
LEFT JOIN updates u ON u.seq = b.best"""

SUBSCRIPTION_QUARANTINE_SQL = """
SELECT DISTINCT sub_event_id, device_id, action,
       CASE WHEN action IS NULL THEN 'null_action' ELSE 'unknown_action' END AS reason
FROM subscriptions WHERE action IS NULL OR action NOT IN ('open', 'close')"""

WATCHED_DEVICES_WITHOUT_PINGS_SQL = """
SELECT device_id, count(DISTINCT sub_event_id) AS events FROM subscriptions
WHERE device_id NOT IN (SELECT device_id FROM device_pings) GROUP BY device_id"""


def _subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriptions")


def channel_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time ranges (in seq) in which each device's live channel is open."""
    return channels.channel_intervals(_subscriptions(spark, base_dir))


def _busy_devices(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """Devices with very many pings and events, told from the stored tables, for the acceptance rule and what follows it."""
    stored = [t.select("device_id", "seq") for t in (read_table(spark, base_dir, "device_pings"),
                                                     _subscriptions(spark, base_dir))]
    return ordered.busy_keys(stored[0].union(stored[1]), ["device_id"], ["seq"],
                             ordered.DEFAULT_ROWS_PER_BLOCK, acceptance.SEGMENT_ROWS)


def _flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    busy = _busy_devices(spark, base_dir)
    return channels.with_channel(live_updates(spark, base_dir, busy), channel_intervals(spark, base_dir), busy=busy)


def gate_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted updates that reached an open channel."""
    return _flagged(spark, base_dir).where(F.col("delivered")).select(*schemas.PING_COLUMNS)


def undelivered_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted updates no open channel received."""
    return _flagged(spark, base_dir).where(~F.col("delivered")).select(*schemas.PING_COLUMNS)


def relay_feed(spark: SparkSession, base_dir: str, device_ids: list[str] | None = None) -> DataFrame:
    """Each device's viewer feed: server-sent-event frames of delivered updates, ordered by seq."""
    return channels.device_feed(gate_by_channel(spark, base_dir), device_ids)


def channel_coverage_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: updates, delivered updates, channels and whether a channel is open now."""
    return channels.coverage(_flagged(spark, base_dir), channel_intervals(spark, base_dir))


def position_at_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each channel opening, the last accepted position a new viewer should see first."""
    busy = _busy_devices(spark, base_dir)
    return channels.position_at_open(live_updates(spark, base_dir, busy), channel_intervals(spark, base_dir), busy=busy)


def subscription_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription events with a missing or unknown action, set aside with the reason."""
    return channels.quarantine(_subscriptions(spark, base_dir))


def watched_devices_without_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribed device ids that never sent a ping."""
    return channels.watched_without_pings(_subscriptions(spark, base_dir),
                                          read_table(spark, base_dir, "device_pings"))


VIEWER_COUNTS_PER_DEVICE_SQL = """
SELECT device_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour, count(*) AS opens,
       count(DISTINCT viewer_id) AS viewers
FROM (SELECT DISTINCT * FROM subscriptions) WHERE action = 'open' GROUP BY ALL"""


def viewer_counts_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC hour of the relay clock: feed openings and distinct viewers opening it.

    Sizes the relay's fan-out per device. Copies (equal ``sub_event_id``)
    count once; only the exact action ``open`` counts; null viewers are
    counted as openings but not as viewers.
    """
    return channels.viewer_counts(_subscriptions(spark, base_dir))


RELAY_FEED_SQL = _UPDATES_AND_CHANNELS + """
SELECT device_id, seq, 'data:' || replace(to_json(struct_pack(deviceId := device_id, latitude := latitude,
       longitude := longitude, "timestamp" := ts_ms))::VARCHAR, ':NaN,', ':"NaN",') || chr(10) || chr(10) AS frame
FROM delivered"""


def write_relay_feed(spark: SparkSession, base_dir: str, path: str, device_ids: list[str] | None = None) -> None:
    """Write the feeds as one table in (device, seq) order; the feed of a busy device spans several files.

    Any number of viewers can read it; a viewer filters its device and orders by ``seq``.
    """
    feed = relay_feed(spark, base_dir, device_ids)
    feed.repartitionByRange("device_id", "seq").sortWithinPartitions("device_id", "seq").write.mode("errorifexists").parquet(path)


def write_subscription_quarantine(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the quarantined subscription events to their own table."""
    subscription_quarantine(spark, base_dir).write.mode("errorifexists").parquet(path)


POSITION_DISCLOSURES_SQL = _UPDATES_AND_CHANNELS + """, e AS (
  SELECT DISTINCT sub_event_id, viewer_id, device_id, seq, action FROM subscriptions WHERE action IN ('open', 'close')
), o AS (
  SELECT *, min(CASE WHEN action = 'close' THEN {'seq': seq, 'id': sub_event_id} END) OVER (
           PARTITION BY device_id ORDER BY seq, sub_event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING).seq AS close_seq
  FROM e
)
SELECT o.sub_event_id, o.viewer_id, o.device_id, o.seq AS open_seq, o.close_seq, count(u.seq) AS positions,
       min(u.seq) AS first_seq, max(u.seq) AS last_seq
FROM o LEFT JOIN updates u ON u.device_id = o.device_id AND u.seq > o.seq AND (o.close_seq IS NULL OR u.seq <= o.close_seq)
WHERE o.action = 'open' GROUP BY ALL"""


def position_disclosures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Privacy log: per viewer's opening, the stretch of a device's positions shown to them and how many."""
    busy = _busy_devices(spark, base_dir)
    return channels.disclosures(live_updates(spark, base_dir, busy), _subscriptions(spark, base_dir), busy=busy)


DELIVERY_FUNNEL_DAILY_SQL = _UPDATES_AND_CHANNELS + """, r AS (
  SELECT device_id, seq, bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS ok
  FROM delivery_receipts GROUP BY ALL
), f AS (
  SELECT g.device_id, CAST(g.received_at AS DATE) AS day, u.seq IS NOT NULL AS accepted, r.seq IS NOT NULL AS posted,
         coalesce(r.ok, false) AS ok, d.seq IS NOT NULL AS shown
  FROM (SELECT DISTINCT seq, device_id, received_at FROM device_pings) g
  LEFT JOIN updates u USING (seq) LEFT JOIN delivered d USING (seq)
  LEFT JOIN r ON r.seq = g.seq AND r.device_id = g.device_id
)
SELECT device_id, day, count(*) AS pings, count_if(accepted) AS accepted, count_if(accepted AND posted) AS posted,
       count_if(accepted AND ok) AS acknowledged, count_if(accepted AND ok AND shown) AS seen,
       count_if(NOT accepted AND posted) AS posted_unaccepted
FROM f GROUP BY ALL"""


def delivery_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and UTC day of ingest: pings accepted, posted, acknowledged by a relay and seen by a viewer."""
    return receipts.daily_funnel(read_table(spark, base_dir, "device_pings"), _flagged(spark, base_dir),
                                 read_table(spark, base_dir, "delivery_receipts"))
