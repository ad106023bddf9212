"""Posting accepted updates to the relay while pings stream in, with one receipt for each.

Receipts go to a table that Spark commits together with the micro-batch: one that
fails leaves none, and its repetition leaves them once. The posts themselves can't
be taken back, so a relay may see an update again after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pingroute.operators import delivery
from pingroute.streaming.tracking import accepted_stream


def start_posting(pings: DataFrame, receipts_path: str, checkpoint: str, base_url: str = delivery.DEFAULT_BASE_URL,
                  make_transport: Callable[[], Callable[[str, str], int]] = delivery.urllib_transport,
                  available_now: bool = False) -> StreamingQuery:
    """Start the stream; receipts hold ``device_id, seq, endpoint, http_status``.

    The acceptance rule leaves a device's updates in one task, in the order of
    ``seq``, and they are posted right there. A request without a reply fails
    the micro-batch.
    """
    routed = delivery.route_by_device(delivery.encode_updates(accepted_stream(pings)), base_url)
    receipts = delivery.post_each(routed, make_transport, ["device_id", "seq", "endpoint"], "http_status")
    writer = (receipts.writeStream.format("parquet").outputMode("append")
              .option("path", receipts_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
