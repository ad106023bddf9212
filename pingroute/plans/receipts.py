"""Jobs over the delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingroute.operators import receipts
from pingroute.sources import read_table

_RECEIPTS = """
r AS (SELECT DISTINCT * FROM delivery_receipts),
rh AS (SELECT *, CASE WHEN position('://' IN endpoint) > 0
                      THEN split_part(split_part(endpoint, '://', 2), '/', 1) END AS relay_host,
              coalesce(http_status BETWEEN 200 AND 299, false) AS ok FROM r)"""

DELIVERY_STATUS_SUMMARY_SQL = "WITH " + _RECEIPTS + """
SELECT relay_host, CASE WHEN http_status IS NULL THEN 'no_reply' ELSE (http_status // 100)::VARCHAR || 'xx' END
       AS status_class, count(*) AS attempts, count(DISTINCT (device_id, seq)) AS pings
FROM rh GROUP BY ALL"""

FAILED_DELIVERIES_TO_RESEND_SQL = "WITH " + _RECEIPTS + """
SELECT device_id, seq, count(*) AS attempts, arg_max(http_status, (sent_at, receipt_id)) AS last_status,
       max(sent_at) AS last_sent_at
FROM rh WHERE (device_id, seq) IN (SELECT (device_id, seq) FROM device_pings)
GROUP BY device_id, seq HAVING NOT bool_or(ok)"""

DUPLICATE_DELIVERIES_SQL = "WITH " + _RECEIPTS + """
SELECT rh.device_id, p.ts_ms, count(*) AS deliveries, count(DISTINCT rh.seq) AS seqs
FROM rh JOIN (SELECT DISTINCT device_id, seq, ts_ms FROM device_pings) p USING (device_id, seq)
WHERE rh.ok AND p.ts_ms IS NOT NULL GROUP BY rh.device_id, p.ts_ms HAVING count(*) >= 2"""

ORPHAN_RECEIPTS_SQL = "WITH " + _RECEIPTS + """
SELECT receipt_id, device_id, seq, sent_at FROM rh
WHERE (device_id, seq) NOT IN (SELECT (device_id, seq) FROM device_pings)"""

DELIVERY_DELAY_PER_HOUR_SQL = "WITH " + _RECEIPTS + """
, f AS (SELECT device_id, seq, min(sent_at) AS first_ok FROM rh WHERE ok GROUP BY ALL)
SELECT date_trunc('hour', p.received_at) AS hour, count(*) AS pings,
       avg((epoch_us(f.first_ok) - epoch_us(p.received_at)) / 1000.0) AS avg_delay_ms,
       max((epoch_us(f.first_ok) - epoch_us(p.received_at)) / 1000.0) AS max_delay_ms
FROM (SELECT DISTINCT device_id, seq, received_at FROM device_pings) p JOIN f USING (device_id, seq)
GROUP BY 1"""


def _receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delivery_receipts")


def _pings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_pings")


def delivery_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per relay host and status class: attempts and distinct pings."""
    return receipts.status_summary(_receipts(spark, base_dir))


def delivery_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency percentiles per relay host."""
    return receipts.latency_quantiles(_receipts(spark, base_dir))


def failed_deliveries_to_resend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived pings whose every delivery attempt failed."""
    return receipts.failed_to_resend(_receipts(spark, base_dir), _pings(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings delivered successfully more than once."""
    return receipts.duplicate_deliveries(_receipts(spark, base_dir), _pings(spark, base_dir))


def orphan_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts naming a ping the archive does not hold."""
    return receipts.orphans(_receipts(spark, base_dir), _pings(spark, base_dir))


def delivery_delay_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from ingest to first successful delivery, per UTC hour of ingest."""
    return receipts.delay_per_hour(_receipts(spark, base_dir), _pings(spark, base_dir))
