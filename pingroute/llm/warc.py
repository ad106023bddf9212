"""A content-addressed web archive.

Payloads are stored once under their SHA-256 address; the exact headers of all
WARC records are stored apart from them. Joining both by address gives every
original record back, and each payload is hashed again when it is read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads shorter than this are cheaper to repeat than to refer to.
REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(digest: Column) -> Column:
    """Base32 of a 160-bit hexadecimal digest, 40 bits at a time."""
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _utc_now() -> Column:
    """The present time as a clock in UTC shows it, whatever the session's time zone."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())


def _header(kind: str) -> Column:
    revisit = [] if kind == "response" else [
        F.lit(f"WARC-Profile: {_PROFILE}"), F.concat(F.lit("WARC-Refers-To: <urn:record:"), "_kept", F.lit(">"))]
    length = F.col("_bytes") if kind == "response" else F.lit(0)
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), F.coalesce(F.col("_id"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(_utc_now(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A line break would end the header field.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("_url", r"[\r\n]+", "%0A")), *revisit,
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("_sha1"))),
        F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), length), F.lit("\r\n"))


def write_archive(pages: DataFrame, root: str, record_id: str, url: str, payload: str) -> None:
    """Archive each row of ``pages`` as one WARC record under the new folder ``root``.

    ``payload`` is text or bytes; null is an empty payload. Among records with
    equal payloads of at least :data:`REVISIT_BYTES` bytes, the one with the
    largest id is the response and the others revisit it; rows that share the
    largest id are all responses, as are equal payloads without any id.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(record_id).alias("_key"), F.col(record_id).cast("string").alias("_id"),
                        F.col(url).alias("_url"), F.sha2(body, 256).alias("address"), F.sha1(body).alias("_sha1"),
                        F.octet_length(body).alias("_bytes"))
    kept = rows.where(F.col("_bytes") >= REVISIT_BYTES).groupBy("address").agg(
        F.max("_key").alias("_largest"), F.max(F.struct("_key", "_id"))["_id"].alias("_kept"))
    revisits = (F.col("_bytes") >= REVISIT_BYTES) & ~F.col("_key").eqNullSafe(F.col("_largest"))
    headers = rows.join(kept, "address", "left").select(
        "address", F.when(revisits, _header("revisit")).otherwise(_header("response")).cast("binary").alias("header"))
    headers.write.parquet(os.path.join(root, "headers"), compression="zstd")
    (pages.select(F.sha2(body, 256).alias("address"), body.alias("payload")).dropDuplicates(["address"])
     .write.parquet(os.path.join(root, "payloads"), compression="zstd"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All records: ``header``, ``payload`` (of revisits, that of the record they refer to), facts of both.

    ``verified`` is false where a payload no longer has the digest it is stored
    under. The facts are computed before the join, so a reader who leaves
    ``payload`` out shuffles no payloads.
    """
    headers = spark.read.parquet(os.path.join(root, "headers"))
    payloads = spark.read.parquet(os.path.join(root, "payloads")).select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), (F.sha2("payload", 256) == F.col("address")).alias("verified"))
    text = F.col("header").cast("string")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))

    return headers.join(payloads, "address").select(
        "header", "payload", "payload_bytes", "payload_digest", "verified",
        field("(?m)^WARC-Type: ([a-z]+)").alias("record_type"), field("(?m)^WARC-Record-ID: <urn:record:([^>]*)>").alias("record_id"),
        field("(?m)^WARC-Refers-To: <urn:record:([^>]*)>").alias("refers_to"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write records of :func:`read_archive` as plain ``.warc`` text files, one record after the other."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    end = F.lit("\r\n").cast("binary")
    (records.select(F.concat("header", block, end).cast("string").alias("value"))
     .write.option("lineSep", "\r\n").text(path))
