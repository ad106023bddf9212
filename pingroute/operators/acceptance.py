"""The per-device acceptance rule.

For each device, pings are taken in arrival order (``seq``) and compared with the
device's last *accepted* ping. The first matching case decides:

========================================  ==========
condition                                 verdict
========================================  ==========
``ts_ms`` is null (or the device is null) ``invalid``
no accepted ping yet                      ``first``
``ts_ms <=`` accepted ``ts_ms``           ``stale``
latitude null                             ``invalid``
latitude same as accepted                 ``unmoved``
longitude null                            ``invalid``
longitude same as accepted                ``unmoved``
otherwise                                 ``moved``
========================================  ==========

Only ``first`` and ``moved`` replace the accepted ping. "Same" is exact double
equality (NaN equals NaN, 0.0 differs from -0.0, anything differs from a stored
null). With ``moved="either"`` a ping is unmoved only when both coordinates are
the same, and a null in either coordinate is invalid.

This is an ordered fold: a ping's verdict depends on the last accepted ping, not
on the previous one, so ``lag()`` or running aggregates give wrong answers. The
batch plan hash-partitions by device, sorts each partition by (device, seq) and
streams the sorted rows through a :class:`Fold` in Arrow batches, carrying
one small state per device; memory stays constant however many pings a device
has. A device with very many pings is cut into seq segments folded in parallel
(:func:`_segmented_fold`). Rows with equal ``seq`` are
copies of one arrival and are judged once.
The streaming plan shares :class:`Fold` (see ``pingroute.streaming``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute import schemas
from pingroute.functions.doubles import NULL_BITS, double_bits
from pingroute.operators import ordered, segments
from pingroute.operators.ordered import BLOCK, BUSY
from pingroute.session import stored, work_dir

#: A segment's pings are held in Python while its links are found, a few hundred bytes each.
SEGMENT_ROWS = 60_000

FIRST, MOVED, STALE, UNMOVED, INVALID = "first", "moved", "stale", "unmoved", "invalid"
ACCEPTED = (FIRST, MOVED)


#: The verdicts with their details, and the names of their places.
_OUTCOMES = [(INVALID, "null_device"), (INVALID, "null_ts"), (FIRST, None), (STALE, None), (INVALID, "null_latitude"),
             (UNMOVED, "latitude"), (INVALID, "null_longitude"), (UNMOVED, "longitude"), (UNMOVED, "both"), (MOVED, None)]
(NULL_DEVICE, NULL_TS, NEW, LATE, NULL_LATITUDE, SAME_LATITUDE, NULL_LONGITUDE, SAME_LONGITUDE, SAME_BOTH,
 NEWER) = range(len(_OUTCOMES))
_VERDICTS, _DETAILS = (pa.array(names, pa.string()) for names in zip(*_OUTCOMES))
#: The same as Python texts, to look up with an array of outcomes.
VERDICT_NAMES, DETAIL_NAMES = (np.array(names, object) for names in zip(*_OUTCOMES))

START_COLUMNS = ["start_latitude", "start_longitude", "start_ts_ms", "start_seq"]
#: An accepted ping: ``seq``, the coordinates' bit patterns and ``ts_ms``.
State = tuple[int | None, int, int, int]


def _accepted_rows(run, lat, lon, ts, clocked, starts: list[State | None], either: bool) -> list[int]:
    """The places of the accepted rows. ``run`` numbers the devices, ``starts`` holds what each of them starts from."""
    found: list[int] = []
    current, last_ts, last_lat, last_lon = -1, 0, 0, 0
    places = np.flatnonzero(clocked)
    columns = (places, run[places], ts[places], lat[places], lon[places])
    for place, number, t, a, o in zip(*(c.tolist() for c in columns)):
        first = False
        if number != current:
            current, start = number, starts[number]
            if start is None:
                first = True
            else:
                _, last_lat, last_lon, last_ts = start
        if first or (t > last_ts and a != NULL_BITS and o != NULL_BITS and (
                (a != last_lat or o != last_lon) if either else (a != last_lat and o != last_lon))):
            found.append(place)
            last_ts, last_lat, last_lon = t, a, o
    return found


class Fold:
    """Judges rows sorted by device (and segment) and arrival, batch after batch; only the last device's state is kept.

    ``key`` and ``state`` name a device whose accepted ping is known before its first row.
    """

    def __init__(self, either: bool, merge_copies: bool = True, key: tuple | None = None, state: State | None = None):
        self._either, self._merge_copies = either, merge_copies
        self._key, self.state, self._last_seq = key, state, None

    def _begins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Which rows are the first of their device (and segment)."""
        devices = batch.column("device_id")
        codes = devices.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        new = np.concatenate([[True], codes[1:] != codes[:-1]])
        ends = [(devices[0].as_py(),), (devices[-1].as_py(),)]
        if BLOCK in batch.schema.names:
            blocks = batch.column(BLOCK).to_numpy(zero_copy_only=False)
            new[1:] |= blocks[1:] != blocks[:-1]
            ends = [(*ends[0], int(blocks[0])), (*ends[1], int(blocks[-1]))]
        new[0] = ends[0] != self._key
        self._key = ends[1]
        return new

    def _copies(self, seqs: pa.Array, new: np.ndarray) -> np.ndarray:
        """Which rows repeat the arrival before them."""
        seq, known = _numbers(seqs), _present(seqs)
        copy = ~new & known
        copy[1:] &= known[:-1] & (seq[1:] == seq[:-1])
        copy[0] &= self._last_seq is not None and seq[0] == self._last_seq
        self._last_seq = seqs[-1].as_py()
        return copy

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The batch's distinct arrivals with their verdicts."""
        kept, outcome, *compared = self.outcomes(batch)
        if not len(outcome):
            return pa.RecordBatch.from_pylist([], VERDICT_ARROW)
        if len(outcome) < batch.num_rows:
            batch = batch.filter(pa.array(kept))
        outcome = pa.array(outcome)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in schemas.PING_COLUMNS), _VERDICTS.take(outcome), _DETAILS.take(outcome), *compared],
            schema=VERDICT_ARROW)

    def outcomes(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Which rows are distinct arrivals; their outcomes, and ``seq`` and ``ts_ms`` of the pings they were compared with."""
        new = self._begins(batch)
        kept = np.ones(len(new), bool)
        if self._merge_copies:
            kept = ~self._copies(batch.column("seq"), new)
            if not kept.all():
                batch, new = batch.filter(pa.array(kept)), new[kept]
        if not batch.num_rows:
            return kept, np.array([], np.int64), pa.array([], pa.int64()), pa.array([], pa.int64())
        # Run 0 goes on from the batch before; every other one begins in this batch.
        heads, run = np.flatnonzero(new), np.cumsum(new)
        starts: list[State | None] = [self.state] + [None] * len(heads)
        if "start_ts_ms" in batch.schema.names:
            first = batch.select(START_COLUMNS).take(pa.array(heads))
            bits = [double_bits(first.column(c)).tolist() for c in START_COLUMNS[:2]]
            saved = zip(first.column("start_seq").to_pylist(), *bits, first.column("start_ts_ms").to_pylist())
            starts[1:] = [s if s[3] is not None else None for s in saved]

        seqs, clocks = batch.column("seq"), batch.column("ts_ms")
        lat, lon = double_bits(batch.column("latitude")), double_bits(batch.column("longitude"))
        ts, known = _numbers(clocks), _present(batch.column("device_id"))
        clocked = known & _present(clocks)
        accepted = _accepted_rows(run, lat, lon, ts, clocked, starts, self._either)

        # A row is compared with the accepted row before it, or with what its run starts from; the starts are put in front.
        latest = np.full(len(run) + 1, -1)
        latest[np.array(accepted, np.int64) + 1] = accepted
        latest = np.maximum.accumulate(latest)
        begin, held = np.concatenate([[0], heads]), np.array([s is not None for s in starts])
        against = np.where(latest[:-1] >= begin[run], latest[:-1] + len(starts), np.where(held[run], run, -1))
        against[~known] = -1
        front = list(zip(*(s or (None, 0, 0, 0) for s in starts)))
        last_lat, last_lon, last_ts = (np.concatenate([np.array(own, np.int64), column])[against]
                                       for own, column in zip(front[1:], (lat, lon, ts)))
        no_lat, no_lon, same_lat, same_lon = lat == NULL_BITS, lon == NULL_BITS, lat == last_lat, lon == last_lon
        cases = {NULL_DEVICE: ~known, NULL_TS: ~clocked, NEW: against < 0, LATE: ts <= last_ts, NULL_LATITUDE: no_lat}
        cases |= ({NULL_LONGITUDE: no_lon, SAME_BOTH: same_lat & same_lon} if self._either else
                  {SAME_LATITUDE: same_lat, NULL_LONGITUDE: no_lon, SAME_LONGITUDE: same_lon})
        outcome = np.select(list(cases.values()), list(cases), NEWER)

        end = int(latest[-1])
        self.state = starts[run[-1]] if end < begin[run[-1]] else (
            seqs[end].as_py(), int(lat[end]), int(lon[end]), int(ts[end]))
        compared = pa.array(against, mask=against < 0)
        return (kept, outcome, pa.concat_arrays([pa.array(front[0], pa.int64()), seqs]).take(compared),
                pa.concat_arrays([pa.array(front[3], pa.int64()), clocks]).take(compared))


def _numbers(column: pa.Array) -> np.ndarray:
    return (column.fill_null(0) if column.null_count else column).to_numpy(zero_copy_only=False)


def _present(column: pa.Array) -> np.ndarray:
    return column.is_valid().to_numpy(zero_copy_only=False)


def _fold_batches(either: bool, merge_copies: bool = True):
    """mapInArrow body: judge partitions sorted by (device_id[, _blk], seq).

    Where rows carry a segment, every (device, segment) pair is folded on its own from the start state on its rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = Fold(either, merge_copies)
        for batch in batches:
            if batch.num_rows:
                judged = fold.judge(batch)
                if judged.num_rows:
                    yield judged

    return run


VERDICT_ARROW = pa.schema([
    ("seq", pa.int64()), ("device_id", pa.string()), ("latitude", pa.float64()), ("longitude", pa.float64()),
    ("ts_ms", pa.int64()), ("verdict", pa.string()), ("detail", pa.string()),
    ("accepted_seq", pa.int64()), ("accepted_ts_ms", pa.int64()),
])


def key_by_device(pings: DataFrame, order: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """Bring each device's pings together in arrival order: hash-partition by device, sort within.

    ``order`` defaults to ``seq``; ``keys`` defaults to the device. An
    explicit partition count (the configured shuffle width) keeps AQE from
    merging a small input into one task, which would serialise the Python
    step that usually follows.
    """
    keys = keys or ["device_id"]
    width = int(pings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pings.repartition(width, *keys).sortWithinPartitions(*keys, *(order or ["seq"]))


def _fold(rows: DataFrame, either: bool, merge_copies: bool, order_cols: list[str], segmented: bool) -> DataFrame:
    """Key by device (and segment), sort into arrival order and run the fold."""
    keys = ["device_id", BLOCK] if segmented else ["device_id"]
    return key_by_device(rows, order_cols, keys).mapInArrow(_fold_batches(either, merge_copies), schemas.VERDICT)


def classify_pings(pings: DataFrame, moved: str = "both", start: DataFrame | None = None,
                   order: list[str] | None = None,
                   rows_per_segment: int | None = ordered.DEFAULT_ROWS_PER_BLOCK, busy=ordered.CHECK) -> DataFrame:
    """Give every arrival its verdict under the acceptance rule.

    ``pings`` needs ``seq, device_id, latitude, longitude, ts_ms``. ``start``
    optionally holds saved state, one row per device with ``device_id,
    latitude, longitude, ts_ms, last_seq``: such a device starts from that
    accepted ping and its pings with ``seq <= last_seq`` are skipped. Returns
    one row per distinct ``(device_id, seq)`` with ``verdict``, ``detail`` (the
    null field for invalid pings, the repeated axis for unmoved ones) and the
    ``accepted_seq`` / ``accepted_ts_ms`` the ping was compared with.

    ``order`` names other columns that give the arrival order (for example
    broker time, partition and offset of raw messages); ``seq`` then only
    identifies rows, and rows are not merged on equal ``seq``.

    Devices with more than ``rows_per_segment`` rows are folded in parallel
    segments of at most about :data:`SEGMENT_ROWS` (see :func:`_segmented_fold`); None folds every device in one task.
    ``busy`` may name the devices to split instead (see :func:`ordered.blocks_of`).
    """
    if moved not in ("both", "either"):
        raise ValueError("moved must be 'both' or 'either'")
    order_cols = list(order) if order else ["seq"]
    rows = pings.select(*schemas.PING_COLUMNS, *[c for c in order_cols if c not in schemas.PING_COLUMNS])
    if start is not None:
        saved = start.select(
            "device_id",
            F.col("latitude").alias("start_latitude"), F.col("longitude").alias("start_longitude"),
            F.col("ts_ms").alias("start_ts_ms"), F.lit(None).cast("bigint").alias("start_seq"),
            F.col("last_seq").alias("_skip_to"))
        rows = (rows.join(saved, "device_id", "left")
                .where(F.col("_skip_to").isNull() | (F.col("seq") > F.col("_skip_to")))
                .drop("_skip_to"))
    either = moved == "either"
    if not isinstance(busy, str):
        return (_fold(rows, either, not order, order_cols, False) if busy is None
                else _segmented_fold(rows, busy, either, not order, order_cols))
    if rows_per_segment:
        busy = ordered.busy_keys(rows.where(F.col("device_id").isNotNull()), ["device_id"], order_cols,
                                 rows_per_segment, min(rows_per_segment, SEGMENT_ROWS))
        if busy is not None:
            return _segmented_fold(rows, busy, either, not order, order_cols)
    return _fold(rows, either, not order, order_cols, False)


def accepted(verdicts: DataFrame) -> DataFrame:
    """The accepted pings (first or moved) with their own values."""
    return verdicts.where(F.col("verdict").isin(*ACCEPTED)).select(*schemas.PING_COLUMNS)


def differences(one: DataFrame, other: DataFrame) -> DataFrame:
    """Pings that only one of two tables holds, with ``side`` (``one`` or ``other``); coordinates compare exactly."""
    sides = [t.select(*schemas.PING_COLUMNS, F.lit(name).alias("side")) for t, name in ((one, "one"), (other, "other"))]
    exact = [F.col(c).cast("string").alias(f"_{c}") for c in ("latitude", "longitude")]
    return (sides[0].union(sides[1]).groupBy("seq", "device_id", "ts_ms", *exact)
            .agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
                 F.min("side").alias("side"), F.count_distinct("side").alias("sides"))
            .where("sides = 1").select(*schemas.PING_COLUMNS, "side"))


def first_pings(pings: DataFrame) -> DataFrame:
    """Each device's first arrival with a timestamp, values unchanged.

    This is the ``first`` verdict, computed as an aggregate instead of the fold:
    ``min_by`` is partially aggregated before the shuffle, so a busy device
    costs one small row per map task.
    """
    ping = F.struct(*[F.col(c) for c in schemas.PING_COLUMNS])
    return (pings.where(F.col("ts_ms").isNotNull())
            .groupBy("device_id").agg(F.min_by(ping, F.col("seq")).alias("p"))
            .select("p.*"))


def last_positions(verdicts: DataFrame) -> DataFrame:
    """Each device's accepted ping with the largest seq (the state the job keeps)."""
    ping = F.struct(*[F.col(c) for c in schemas.PING_COLUMNS])
    return (accepted(verdicts).groupBy("device_id")
            .agg(F.max_by(ping, F.col("seq")).alias("p")).select("p.*"))


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Per device: arrivals judged and how many got each verdict."""
    v = F.col("verdict")
    return verdicts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pings"),
        *[F.count_if(v == F.lit(name)).alias(name) for name in (FIRST, MOVED, STALE, UNMOVED, INVALID)])


def _segmented_fold(rows: DataFrame, busy: DataFrame, either: bool, merge_copies: bool = True,
                    order_cols: tuple | list = ("seq",)) -> DataFrame:
    """The fold with busy devices split into segments of their arrivals that are folded in parallel.

    Ordinary devices are folded whole. For each segment of a busy device, :func:`segments.entries` finds the accepted
    ping it starts from, so that every segment is folded once and on its own, whatever the device's clock does.
    """
    work_dir(rows.sparkSession)  # intermediate results go to the checkpoint folder
    order_cols = list(order_cols)
    blocked = ordered.with_blocks(rows, ["device_id"], order_cols, busy)
    calm = _fold(blocked.where(~F.col(BUSY)).drop(BLOCK, BUSY), either, merge_copies, order_cols, False)
    parts = stored(blocked.where(F.col(BUSY)).drop(BUSY), "segments")  # several steps read them
    started = parts
    if START_COLUMNS[0] not in parts.columns:
        started = parts.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                      zip(START_COLUMNS, ["double", "double", "bigint", "bigint"])])
    entries = F.broadcast(segments.entries(started, order_cols, either))  # one row a segment
    split = _fold(parts.drop(*START_COLUMNS).join(entries, ["device_id", BLOCK]), either, merge_copies, order_cols, True)
    return calm.unionByName(split)
