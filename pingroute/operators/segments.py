"""The accepted ping that each segment of a busy device starts from, found without folding the segments one by one.

An accepted ping alone decides which later ping is accepted next. So every ping can be linked to the ping it would
accept, and only the links that leave a segment matter between segments:

1. Each segment lists its last pings: those after which it accepts nothing more. The path through a segment always ends
   at one of them.
2. Each last ping looks for the next segment that holds a ping it would accept, and there for the last ping that the path
   from it ends at. That gives one link per last ping, from segment to segment.
3. Following the links from the device's first ping, with steps of doubling length, finds the pings that are really
   accepted last in their segments. The later segments start from them.

To know whether a set of pings holds one that some accepted ping would accept, at most five of them are needed: the
latest by clock, and the latest among those that differ from it in the coordinates that could rule it out. These few
stand for whole segments, and for blocks of pings within a segment.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingroute.functions.doubles import arrow_double_bits
from pingroute.operators.ordered import BLOCK

#: Clock, latitude and longitude (bit patterns; an accepted first ping may lack coordinates).
Ping = tuple[int, int | None, int | None]

_BLOCK_ROWS = 256
#: The last pings of a device are dealt to so many tasks when they look for their next segment.
_PARTS = 32
_PLACE = ["seq", "ts_ms", "latitude", "longitude"]
_PLACE_TYPE = "seq bigint, ts_ms bigint, latitude double, longitude double"
_PLACE_FIELDS = [("seq", pa.int64()), ("ts_ms", pa.int64()), ("latitude", pa.float64()), ("longitude", pa.float64())]
_LEAVING = pa.schema([("device_id", pa.string()), (BLOCK, pa.int64()), *_PLACE_FIELDS, ("first", pa.bool_()),
                      ("target", pa.int64())])
_LINKS = pa.schema([("device_id", pa.string()), ("origin", pa.int64()), ("first", pa.bool_()), (BLOCK, pa.int64()),
                    *_PLACE_FIELDS])


def accepts(last: Ping, ping: Ping, either: bool) -> bool:
    """Whether ``ping`` (with all values) is accepted after ``last``."""
    if ping[0] <= last[0]:
        return False
    if either:
        return ping[1] != last[1] or ping[2] != last[2]
    return ping[1] != last[1] and ping[2] != last[2]


def deciding(pings: list[Ping], either: bool) -> list[Ping]:
    """The few pings that tell for every accepted ping whether it would accept any of ``pings``."""
    if len(pings) < 2:
        return pings
    latest = max(pings)
    kept = {latest}
    if either:
        others = [p for p in pings if p[1:] != latest[1:]]
        return [latest, max(others)] if others else [latest]
    for axis, other in ((1, 2), (2, 1)):
        rest = [p for p in pings if p[axis] != latest[axis]]
        if rest:
            second = max(rest)
            kept.add(second)
            rest = [p for p in rest if p[other] != second[other]]
            if rest:
                kept.add(max(rest))
    return sorted(kept, reverse=True)


class Search:
    """Finds the first of many sets of pings that holds one an accepted ping would accept."""

    def __init__(self, sets: list[list[Ping]], either: bool):
        self._either, self._levels = either, [sets]
        while len(self._levels[-1]) > 1:
            below = self._levels[-1]
            self._levels.append([deciding([p for s in below[i:i + 2] for p in s], either) for i in range(0, len(below), 2)])

    def _holds(self, last: Ping, level: int, place: int) -> bool:
        return any(accepts(last, p, self._either) for p in self._levels[level][place])

    def first(self, last: Ping, start: int) -> int | None:
        """The place of the first such set at or after ``start``."""
        level, place = 0, start
        while place < len(self._levels[level]) and not self._holds(last, level, place):
            place += 1
            while place % 2 == 0 and level < len(self._levels) - 1:
                level, place = level + 1, place // 2
        if place >= len(self._levels[level]):
            return None
        while level:
            level, place = level - 1, 2 * place
            place += not self._holds(last, level, place)
        return place


class Segment:
    """The pings of one segment in arrival order, without those that can't be accepted."""

    def __init__(self, pings: list[Ping], either: bool):
        self.pings, self._either, self._ends = pings, either, {}
        self._blocks = Search([deciding(pings[i:i + _BLOCK_ROWS], either) for i in range(0, len(pings), _BLOCK_ROWS)] or [[]],
                              either)

    def _within(self, last: Ping, start: int, stop: int) -> int | None:
        return next((i for i in range(start, min(stop, len(self.pings))) if accepts(last, self.pings[i], self._either)), None)

    def _next(self, last: Ping, start: int) -> int | None:
        border = -(-start // _BLOCK_ROWS)
        found = self._within(last, start, border * _BLOCK_ROWS)
        if found is None:
            block = self._blocks.first(last, border)
            if block is not None:
                found = self._within(last, block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
        return found

    def end_from(self, last: Ping) -> int:
        """The ping that is accepted last if the segment starts from ``last``, which accepts at least one of its pings."""
        path, at = [], self._next(last, 0)
        while at is not None and at not in self._ends:
            path.append(at)
            at = self._next(self.pings[at], at + 1)
        end = path[-1] if at is None else self._ends[at]
        self._ends.update(dict.fromkeys(path, end))
        return end

    def last_pings(self) -> list[int]:
        """All pings after which none is accepted."""
        found, later, most = [], [], 2 if self._either else 5
        for place in range(len(self.pings) - 1, -1, -1):
            ping = self.pings[place]
            if not any(accepts(ping, p, self._either) for p in later):
                found.append(place)
            if (len(later) < most or ping[0] > later[-1][0]) and not any(p[0] >= ping[0] and p[1:] == ping[1:] for p in later):
                later = deciding([*later, ping], self._either)
        return found


def _pings(rows: pa.Table) -> list[Ping]:
    return list(zip(rows["ts_ms"].to_pylist(), *(arrow_double_bits(rows[c].combine_chunks()) for c in ("latitude", "longitude"))))


def _segment(rows: pa.Table, order: list[str], either: bool) -> tuple[pa.Table, Segment]:
    rows = rows.sort_by([(c, "ascending") for c in order])
    return rows, Segment(_pings(rows), either)


def _ends_of_segments(order: list[str], either: bool):
    """Per segment: its last pings, and the pings that decide for it."""
    def run(rows: pa.Table) -> pa.Table:
        rows, segment = _segment(rows, order, either)
        seqs = rows["seq"].to_pylist()
        last = list({seqs[place]: place for place in segment.last_pings()}.values())  # copies of an arrival count once
        places = {ping: place for place, ping in enumerate(segment.pings)}
        decide = [places[p] for p in deciding(segment.pings, either)]
        found = rows.take(pa.array(last + decide, pa.int64())).select(["device_id", BLOCK, *_PLACE])
        return found.append_column("decides", pa.array([False] * len(last) + [True] * len(decide)))
    return run


def _next_segments(either: bool):
    """The next segment that holds a ping each last ping would accept; last pings without one are left out."""
    def run(rows: pa.Table) -> pa.Table:
        last, deciders = rows.filter(pc.invert(rows["decides"])), rows.filter(rows["decides"])
        if not last.num_rows or not deciders.num_rows:
            return _LEAVING.empty_table()
        sets: dict[int, list[Ping]] = {}
        for block, ping in zip(deciders[BLOCK].to_pylist(), _pings(deciders)):
            sets.setdefault(block, []).append(ping)
        blocks = sorted(sets)
        search = Search([sets[b] for b in blocks], either)
        targets = []
        for block, ping in zip(last[BLOCK].to_pylist(), _pings(last)):
            found = search.first(ping, bisect_right(blocks, block))
            targets.append(None if found is None else blocks[found])
        last = last.append_column("target", pa.array(targets, pa.int64())).select(_LEAVING.names)
        return last.filter(pc.is_valid(last["target"]))
    return run


def _links(order: list[str], either: bool):
    """Where the path from each last ping ends in its next segment."""
    def run(rows: pa.Table) -> pa.Table:
        last, rows = rows.filter(pc.is_valid(rows["first"])), rows.filter(pc.is_null(rows["first"]))
        if not last.num_rows:
            return _LINKS.empty_table()
        rows, segment = _segment(rows, order, either)
        ends = rows.take(pa.array([segment.end_from(ping) for ping in _pings(last)], pa.int64()))
        links = {"device_id": last["device_id"], "origin": last["seq"], "first": last["first"], BLOCK: last["target"]}
        return pa.table(links | {c: ends[c] for c in _PLACE})
    return run


def entries(rows: DataFrame, order: list[str], either: bool) -> DataFrame:
    """The accepted ping each segment starts from: ``device_id``, the segment and ``start_*`` columns, null for none.

    ``rows`` are the busy devices' pings with their segment and the ``start_*`` columns of the device's saved state.
    Every task holds one segment and the last pings that lead to it.
    """
    start = [F.col(f"start_{c}").alias(c) for c in ("seq", "ts_ms", "latitude", "longitude")]
    clocked = rows.where("ts_ms is not null")
    segments = rows.groupBy("device_id", BLOCK).agg(F.first(F.struct(*start)).alias("saved")).checkpoint()
    # A device without a saved state starts from its first ping with a clock, whatever its coordinates.
    origin = (clocked.groupBy("device_id").agg(F.min_by(F.struct(F.col(BLOCK), *_PLACE), F.struct(*order)).alias("p"))
              .join(segments.where(F.col("saved.ts_ms").isNotNull()).groupBy("device_id").agg(F.first("saved").alias("s")),
                    "device_id", "left"))
    saved = F.col("s").isNotNull()
    origin = origin.select("device_id", F.when(saved, -1).otherwise(F.col(f"p.{BLOCK}") - 1).cast("long").alias(BLOCK),
                           *[F.when(saved, F.col(f"s.{c}")).otherwise(F.col(f"p.{c}")).alias(c) for c in _PLACE],
                           F.lit(True).alias("first")).checkpoint()

    able = clocked.where("latitude is not null and longitude is not null").select(
        "device_id", BLOCK, *_PLACE, *[c for c in order if c not in _PLACE])
    ends = able.groupBy("device_id", BLOCK).applyInArrow(
        _ends_of_segments(order, either), f"device_id string, {BLOCK} bigint, {_PLACE_TYPE}, decides boolean").checkpoint()
    # The few deciding pings go to every part of the device's last pings.
    last = ends.where("not decides").withColumn("first", F.lit(False)).unionByName(origin.withColumn("decides", F.lit(False)))
    last = last.withColumn("part", F.pmod(F.xxhash64("seq", BLOCK), F.lit(_PARTS).cast("long")))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PARTS - 1).cast("long")))
    deciders = ends.where("decides").withColumn("first", F.lit(False)).withColumn("part", parts)
    leaving = last.unionByName(deciders).groupBy("device_id", "part").applyInArrow(
        _next_segments(either), f"device_id string, {BLOCK} bigint, {_PLACE_TYPE}, first boolean, target bigint")
    # Rows without "first" are the pings of the segment that the others lead to.
    links = leaving.unionByName(able.withColumn("target", F.col(BLOCK)), allowMissingColumns=True).groupBy(
        "device_id", "target").applyInArrow(
        _links(order, either), f"device_id string, origin bigint, first boolean, {BLOCK} bigint, {_PLACE_TYPE}").checkpoint()

    reached = links.where("first").select("device_id", BLOCK, *_PLACE)
    steps = links.where("not first").drop("first")
    longest = (segments.groupBy("device_id").count().agg(F.max("count")).first()[0] or 0)
    for _ in range(longest.bit_length()):
        ahead = reached.select("device_id", F.col("seq").alias("origin")).join(steps, ["device_id", "origin"]).drop("origin")
        reached = reached.unionByName(ahead).dropDuplicates(["device_id", "seq"]).checkpoint()
        onward = steps.select("device_id", F.col("origin").alias("from"), F.col("seq").alias("origin"))
        steps = onward.join(steps, ["device_id", "origin"]).drop("origin").withColumnRenamed("from", "origin").checkpoint()

    place = F.struct(*_PLACE)
    earlier = Window.partitionBy("device_id").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)  # a row a segment
    found = (segments.join(reached.select("device_id", BLOCK, place.alias("end")), ["device_id", BLOCK], "left")
             .join(origin.select("device_id", F.col(BLOCK).alias("before"), place.alias("origin")), "device_id", "left")
             .withColumn("entry", F.last("end", ignorenulls=True).over(earlier)))
    from_origin = (F.col(BLOCK) > F.col("before") + 1) | F.col("saved.ts_ms").isNotNull()
    entry = F.coalesce("entry", F.when(from_origin, F.col("origin")))
    return found.select("device_id", BLOCK, *[entry[c].alias(f"start_{c}") for c in _PLACE])
