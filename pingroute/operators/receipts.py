"""Reports over the HTTP delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute.functions.text import url_host
from pingroute.functions.time import utc_day, utc_hour

# Relative accuracy parameter of the approximate percentiles (error about 1/accuracy of the count).
PERCENTILE_ACCURACY = 10_000


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with copies (equal ``receipt_id``) counted once, plus ``relay_host`` and ``ok``."""
    status = F.col("http_status")
    return (receipts.dropDuplicates(["receipt_id"])
            .withColumn("relay_host", url_host(F.col("endpoint")))
            .withColumn("ok", F.coalesce((status >= 200) & (status <= 299), F.lit(False))))


def status_class(status) -> F.Column:
    """``2xx`` ... ``5xx`` by status, ``no_reply`` when there was no reply."""
    return F.when(status.isNull(), F.lit("no_reply")).otherwise(
        F.concat(F.floor(status / 100).cast("string"), F.lit("xx")))


def status_summary(receipts: DataFrame) -> DataFrame:
    """Per relay host and status class: attempts and distinct pings."""
    r = distinct_receipts(receipts).withColumn("status_class", status_class(F.col("http_status")))
    return r.groupBy("relay_host", "status_class").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("device_id", "seq").alias("pings"))


def latency_quantiles(receipts: DataFrame) -> DataFrame:
    """Per relay host: receipts with a latency, and approximate p50, p95, p99."""
    r = distinct_receipts(receipts).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (r.groupBy("relay_host").agg(F.count(F.lit(1)).alias("receipts"), q.alias("q"))
            .select("relay_host", "receipts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def ping_keys(pings: DataFrame) -> DataFrame:
    """Distinct (device_id, seq) of the ping archive."""
    return pings.select("device_id", "seq").distinct()


def failed_to_resend(receipts: DataFrame, pings: DataFrame) -> DataFrame:
    """Archived pings whose every delivery attempt failed, with the last attempt's status and time."""
    r = distinct_receipts(receipts).join(ping_keys(pings), ["device_id", "seq"], "left_semi")
    last = F.max_by(F.struct("http_status", "sent_at"), F.struct("sent_at", "receipt_id"))
    return (r.groupBy("device_id", "seq")
            .agg(F.count(F.lit(1)).alias("attempts"), F.bool_or("ok").alias("_any_ok"), last.alias("_last"))
            .where(~F.col("_any_ok"))
            .select("device_id", "seq", "attempts", F.col("_last.http_status").alias("last_status"),
                    F.col("_last.sent_at").alias("last_sent_at")))


def duplicate_deliveries(receipts: DataFrame, pings: DataFrame) -> DataFrame:
    """Readings (device, ts_ms) delivered successfully more than once."""
    readings = pings.select("device_id", "seq", "ts_ms").dropDuplicates(["device_id", "seq"])
    ok = distinct_receipts(receipts).where(F.col("ok")).select("receipt_id", "device_id", "seq")
    joined = ok.join(readings, ["device_id", "seq"]).where(F.col("ts_ms").isNotNull())
    return (joined.groupBy("device_id", "ts_ms")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("seq").alias("seqs"))
            .where(F.col("deliveries") >= 2))


def orphans(receipts: DataFrame, pings: DataFrame) -> DataFrame:
    """Receipts naming a (device_id, seq) the ping archive does not hold."""
    return (distinct_receipts(receipts).join(ping_keys(pings), ["device_id", "seq"], "left_anti")
            .select("receipt_id", "device_id", "seq", "sent_at"))


def delay_per_hour(receipts: DataFrame, pings: DataFrame) -> DataFrame:
    """Per UTC hour of ingest: pings delivered, mean and max delay to the first successful delivery (ms)."""
    first_ok = (distinct_receipts(receipts).where(F.col("ok"))
                .groupBy("device_id", "seq").agg(F.min("sent_at").alias("first_ok")))
    arrived = pings.select("device_id", "seq", "received_at").dropDuplicates(["device_id", "seq"])
    delay_us = F.unix_micros(F.col("first_ok")) - F.unix_micros(F.col("received_at"))
    return (arrived.join(first_ok, ["device_id", "seq"]).withColumn("delay_us", delay_us)
            .groupBy(utc_hour(F.col("received_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("pings"), (F.avg("delay_us") / F.lit(1000.0)).alias("avg_delay_ms"),
                 (F.max("delay_us") / F.lit(1000.0)).alias("max_delay_ms")))


def daily_funnel(pings: DataFrame, updates: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per device and UTC day of ingest: how many pings reached each step of the delivery.

    ``updates`` are the accepted pings with ``delivered`` (whether a viewer's
    channel was open). All three tables are reduced to one row per ping by a
    single aggregation, in which copies and repeated receipts count once.
    """
    no, yes = F.lit(False), F.lit(True)

    def facts(table: DataFrame, **known) -> DataFrame:
        at = known.pop("at", F.lit(None).cast("timestamp"))
        names = ("accepted", "shown", "posted", "ok")
        return table.select("device_id", "seq", at.alias("at"), *[known.get(n, no).alias(n) for n in names])

    acknowledged = F.coalesce(F.col("http_status").between(200, 299), no)
    rows = (facts(pings, at=F.col("received_at"))
            .unionByName(facts(updates, accepted=yes, shown=F.col("delivered")))
            .unionByName(facts(receipts, posted=yes, ok=acknowledged)))
    per_ping = rows.groupBy("device_id", "seq").agg(
        F.max("at").alias("at"), *[F.bool_or(n).alias(n) for n in ("accepted", "shown", "posted", "ok")])
    accepted, ok = F.col("accepted"), F.col("accepted") & F.col("ok")
    # Receipts that match no ping have no time of ingest.
    return per_ping.where(F.col("at").isNotNull()).groupBy("device_id", utc_day(F.col("at")).alias("day")).agg(
        F.count(F.lit(1)).alias("pings"), F.count_if(accepted).alias("accepted"),
        F.count_if(accepted & F.col("posted")).alias("posted"), F.count_if(ok).alias("acknowledged"),
        F.count_if(ok & F.col("shown")).alias("seen"),
        F.count_if(~accepted & F.col("posted")).alias("posted_unaccepted"))
