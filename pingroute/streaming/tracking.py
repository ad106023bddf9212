"""The acceptance rule on a stream, with per-device state that never expires.

``groupBy(device_id).applyInPandasWithState`` hands each micro-batch's rows of a
device to :func:`_step`, which sorts them into arrival order and runs the same
fold as the batch plan (:class:`pingroute.operators.acceptance.Fold`), starting
from the device's saved accepted ping. Coordinates and clock cross into Python as
filled numbers plus null flags, because pandas cannot keep null and NaN apart.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from pingroute.functions.doubles import NULL_BITS
from pingroute.operators.acceptance import ACCEPTED, DETAIL_NAMES, VERDICT_NAMES, Fold

STATE_SCHEMA = ("acc_seq long, acc_lat string, acc_lon string, acc_lat_bits long, acc_lon_bits long, "
                "acc_ts long, last_seq long")

STEP_OUTPUT = ("seq long, device_id string, latitude double, longitude double, ts_ms long, verdict string, "
               "detail string, accepted_seq long, accepted_ts_ms long, missing int")
#: Bits of ``missing``: values that are null, or NaN, which pandas hands back as null.
_NULLS = {"latitude": 1, "longitude": 2, "ts_ms": 4, "accepted_seq": 8, "accepted_ts_ms": 16}
_NANS = {"latitude": 32, "longitude": 64}
#: Rows judged and handed back at once.
_STEP_ROWS = 20_000


def _prepared(pings: DataFrame, order: list[str] | None) -> DataFrame:
    cols = [F.col("seq"), F.col("device_id")]
    for c, zero in (("latitude", 0.0), ("longitude", 0.0), ("ts_ms", 0)):
        cols += [F.coalesce(F.col(c), F.lit(zero)).alias(c), F.col(c).isNull().alias(f"no_{c}")]
    for i, c in enumerate(order or []):
        value = F.col(c)
        if c == "broker_ts":
            value = F.unix_micros(value)
        cols.append(value.alias(f"_o{i}"))
    return pings.select(*cols)


def _text(bits: int) -> str | None:
    return None if bits == NULL_BITS else repr(float(np.int64(bits).view(np.float64)))


def _step(either: bool, merge_copies: bool, n_order: int):
    sort_cols = [f"_o{i}" for i in range(n_order)] or ["seq"]
    values = ["latitude", "longitude", "ts_ms"]
    names = [*dict.fromkeys(["seq", *sort_cols]), *values, *[f"no_{c}" for c in values]]

    def step(key, pdfs, state):
        # Only plain numbers are kept of the micro-batch's rows, some 40 bytes each.
        chunks = [[pdf[c].to_numpy(copy=True) for c in names] for pdf in pdfs]
        rows = {}
        for c in reversed(names):  # a column's chunks go as soon as they are joined
            parts = [chunk.pop() for chunk in chunks]
            rows[c] = parts[0] if len(parts) == 1 else np.concatenate(parts)
        del chunks, parts
        saved = state.get if state.exists else None
        last_seq = saved[6] if saved is not None else None
        idx = np.lexsort([rows[c] for c in reversed(sort_cols)])
        if merge_copies and last_seq is not None:
            idx = idx[rows["seq"][idx] > last_seq]
        if len(idx) == 0:
            return
        start = None
        if saved is not None and saved[5] is not None:
            start = (saved[0], *(NULL_BITS if b is None else b for b in saved[3:5]), saved[5])
        fold = Fold(either, merge_copies, (key[0],), start)
        for at in range(0, len(idx), _STEP_ROWS):
            part = idx[at:at + _STEP_ROWS]
            columns = {c: rows[c][part] for c in names}
            device = pa.repeat(pa.scalar(key[0], pa.string()), len(part))
            kept, outcome, *compared = fold.outcomes(pa.RecordBatch.from_arrays(
                [pa.array(columns["seq"]), device, *[pa.array(columns[c], mask=columns[f"no_{c}"]) for c in values]],
                ["seq", "device_id", *values]))
            if len(outcome) < len(part):
                columns = {c: column[kept] for c, column in columns.items()}
            missing = np.zeros(len(outcome), np.int32)
            for c in values:
                missing[columns[f"no_{c}"]] |= _NULLS[c]
            for c, bit in _NANS.items():
                missing[np.isnan(columns[c])] |= bit
            against = {}
            for c, column in zip(("accepted_seq", "accepted_ts_ms"), compared):
                if column.null_count:
                    missing[column.is_null().to_numpy(zero_copy_only=False)] |= _NULLS[c]
                    column = column.fill_null(0)
                against[c] = column.to_numpy()
            yield pd.DataFrame({
                "seq": columns["seq"], "device_id": key[0], **{c: columns[c] for c in values},
                "verdict": VERDICT_NAMES[outcome], "detail": DETAIL_NAMES[outcome], **against, "missing": missing}, copy=False)
        accepted = [None] * 6
        if fold.state is not None:
            seq, lat, lon, ts = fold.state
            accepted = [seq, _text(lat), _text(lon), *(None if b == NULL_BITS else b for b in (lat, lon)), ts]
        newest = int(rows["seq"].max())
        state.update((*accepted, newest if last_seq is None else max(last_seq, newest)))

    return step


def classify_stream(pings: DataFrame, moved: str = "both", order: list[str] | None = None) -> DataFrame:
    """Verdict rows of a ping stream (same columns as the batch fold).

    The stream must deliver each device's pings in arrival order across
    micro-batches (``seq``, or the ``order`` columns); inside a micro-batch the
    rows are sorted. Without ``order``, a row whose ``seq`` was already judged
    is a copy and is skipped.
    """
    prepared = _prepared(pings, order)
    judged = prepared.groupBy("device_id").applyInPandasWithState(
        _step(moved == "either", not order, len(order or [])), STEP_OUTPUT, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)

    def restored(name: str):
        value = F.col(name)
        if name in _NANS:
            value = F.when(F.col("missing").bitwiseAND(_NANS[name]) != 0, F.lit(float("nan"))).otherwise(value)
        return F.when(F.col("missing").bitwiseAND(_NULLS[name]) == 0, value).alias(name)

    return judged.select("seq", "device_id", *map(restored, ("latitude", "longitude", "ts_ms")), "verdict", "detail",
                         *map(restored, ("accepted_seq", "accepted_ts_ms")))


def accepted_stream(pings: DataFrame, moved: str = "both") -> DataFrame:
    """The accepted updates of a ping stream; those of one device in a micro-batch stay together, in order."""
    return classify_stream(pings, moved).where(F.col("verdict").isin(*ACCEPTED)).select(
        "seq", "device_id", "latitude", "longitude", "ts_ms")


def start_live_updates(pings: DataFrame, output_path: str, checkpoint: str, moved: str = "both",
                       available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start appending accepted updates of a ping stream to a Parquet table."""
    writer = (accepted_stream(pings, moved).writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).start()


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def device_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The per-device state of a running or stopped tracking stream, as a table.

    Reads the state store of the query's last committed micro-batch: one row
    per device with an accepted ping.
    """
    state = spark.read.format("statestore").load(checkpoint)
    s = F.col("value.groupState")
    return (state.where(s["acc_ts"].isNotNull())
            .select(s["acc_seq"].alias("seq"), F.col("key.device_id").alias("device_id"),
                    s["acc_lat"].cast("double").alias("latitude"), s["acc_lon"].cast("double").alias("longitude"),
                    s["acc_ts"].alias("ts_ms")))


def output_paths(root: str) -> tuple[str, str]:
    """(output table, checkpoint) folders under one job folder."""
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")
