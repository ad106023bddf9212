"""Schemas of the tracking tables and of the rows the operators produce."""

from pyspark.sql import types as T

DEVICE_PINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

PING_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("sub_event_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("viewer_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
])

POSITION_SNAPSHOT = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

DELIVERY_RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
])

# A typed ping, the unit the acceptance rule judges.
PING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])

# A ping with the acceptance rule's decision and the accepted ping it was compared with.
VERDICT = T.StructType(PING.fields + [
    T.StructField("verdict", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("accepted_seq", T.LongType()),
    T.StructField("accepted_ts_ms", T.LongType()),
])

PING_COLUMNS = [f.name for f in PING.fields]
