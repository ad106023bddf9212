"""Jobs that turn accepted updates into outbound messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingroute.operators import delivery
from pingroute.operators.archive import arrivals
from pingroute.plans.tracking import VERDICTS_SQL_CTE, live_updates
from pingroute.sources import read_table

# Topic accepted updates are published on when none is given.
DEFAULT_OUTPUT_TOPIC = "fleet.gps.updates"

ROUTE_BY_DEVICE_SQL = """
SELECT DISTINCT seq, device_id, 'http://relay.invalid/feed/' || url_encode(device_id) AS endpoint
FROM device_pings"""

ENCODE_UPDATES_SQL = VERDICTS_SQL_CTE + """
SELECT seq, device_id, replace(to_json(struct_pack(deviceId := device_id, latitude := latitude,
       longitude := longitude, "timestamp" := ts_ms))::VARCHAR, ':NaN,', ':"NaN",') AS payload
FROM verdicts WHERE verdict IN ('first', 'moved')"""


def encode_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outbound JSON message of every accepted update."""
    return delivery.encode_updates(live_updates(spark, base_dir)).select("seq", "device_id", "payload")


def route_by_device(spark: SparkSession, base_dir: str, base_url: str = delivery.DEFAULT_BASE_URL) -> DataFrame:
    """The relay endpoint of every arrival: base URL plus the escaped device id."""
    rows = arrivals(read_table(spark, base_dir, "device_pings").select("seq", "device_id"))
    return delivery.route_by_device(rows, base_url).select("seq", "device_id", "endpoint")


def publish_updates_kafka(spark: SparkSession, base_dir: str, topic: str = DEFAULT_OUTPUT_TOPIC) -> DataFrame:
    """Keyed records of accepted updates: key the device id, value the JSON payload."""
    return delivery.to_kafka_records(delivery.encode_updates(live_updates(spark, base_dir)), topic)


def routed_updates(spark: SparkSession, base_dir: str, base_url: str = delivery.DEFAULT_BASE_URL) -> DataFrame:
    """Accepted updates with payload and endpoint, ready to post."""
    return delivery.route_by_device(delivery.encode_updates(live_updates(spark, base_dir)), base_url)


def publish_updates_http(spark: SparkSession, base_dir: str, base_url: str = delivery.DEFAULT_BASE_URL,
                         make_transport=delivery.urllib_transport) -> DataFrame:
    """POST every accepted update to its relay endpoint and return the receipts."""
    return delivery.push_http(routed_updates(spark, base_dir, base_url), make_transport)



PUBLISH_UPDATES_KAFKA_SQL = VERDICTS_SQL_CTE + """
SELECT seq, 'fleet.gps.updates' AS topic, encode(device_id) AS key,
       encode(replace(to_json(struct_pack(deviceId := device_id, latitude := latitude, longitude := longitude,
       "timestamp" := ts_ms))::VARCHAR, ':NaN,', ':"NaN",')) AS value
FROM verdicts WHERE verdict IN ('first', 'moved')"""
