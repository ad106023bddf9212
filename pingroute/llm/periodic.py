"""Stretches of text that repeat with a fixed period, such as a phrase pasted over and over.

A run is a stretch of words that equals itself moved by its period, is at least four periods and six words long, and
can't be extended. Every document is cut into overlapping tiles, longer ones for longer periods. Each tile is solved on
its own; the parts of runs found in it meet the parts from other tiles under their document and period, where parts that
share a whole period are one run.

Within a tile, periods are looked for by octaves (p up to 2p). A run holds a multiple of p near its start, and the 2p
words from there appear again exactly one period later. So one comparison a word finds the period at each such border;
the run then reaches as far as the text goes on to equal itself on both sides of the border.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingroute.llm.word_hashes import hash_words

#: A run has at least this many periods and words.
MIN_PERIODS, MIN_WORDS = 4, 6
#: Words in the tiles for short periods; tiles for long ones have 16 times the octave's least period.
_TILE = 1 << 15
#: Tiles solved together, in words.
_TOGETHER = 1 << 18

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _tiles(size: int) -> Iterator[tuple[int, int, int, int]]:
    """Overlapping tiles of a document as first word, end, and least and greatest octave looked for in them."""
    if size <= _TILE:
        yield 0, size, 0, 64
        return
    least, greatest, width = 0, _TILE.bit_length() - 5, _TILE
    while least == 0 or MIN_PERIODS << least <= size:
        for first in range(0, max(size - width // 2, 1), width // 2):
            yield first, min(first + width, size), least, greatest
        least = greatest = greatest + 1
        width = 16 << least


def _borders(grams: np.ndarray, place: np.ndarray, left: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiples of ``least`` in each tile whose next 2 x ``least`` words come again once within one to two times
    ``least`` words, and that distance. Words that come again more than once there have a shorter period."""
    at = np.flatnonzero((place >= least) & (left >= 2 * least))
    border = at - (place[at] & (least - 1)) - least
    same = grams[at] == grams[border]
    at, border = at[same], border[same]
    if len(border) > 1:
        repeated = np.zeros(len(border) + 1, bool)
        repeated[1:-1] = border[1:] == border[:-1]
        once = ~(repeated[1:] | repeated[:-1])
        at, border = at[once], border[once]
    return border, at - border


def _is_multiple(words: np.ndarray) -> bool:
    """Whether one period is itself made of equal parts, so that the run has a shorter period."""
    left, factor = len(words), 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            part = len(words) // factor
            if np.array_equal(words[part:], words[:-part]):
                return True
            while left % factor == 0:
                left //= factor
        factor += 1
    return False


def _solve(tiles: list[np.ndarray], least: int, greatest: int) -> Iterator[tuple[int, int, int, int]]:
    """Parts of runs in each tile as tile number, start, end and period; octaves from ``least`` to ``greatest``."""
    order = sorted(range(len(tiles)), key=lambda i: -len(tiles[i]))  # tiles too short for an octave are a tail
    sizes = np.array([len(tiles[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    words = np.concatenate([tiles[i] for i in order])
    place = np.arange(len(words)) - np.repeat(starts[:-1], sizes)
    left = np.repeat(sizes, sizes) - place
    grams, octave = words, 0
    while octave <= greatest:
        period = 1 << octave
        kept = starts[np.count_nonzero(sizes >= max(MIN_WORDS, MIN_PERIODS * period))]
        if not kept:
            return
        grams = grams[:kept]
        longer = grams[:-period] * np.uint64(0x9E3779B97F4A7C15) + grams[period:]  # twice as many words from each place
        grams = longer ^ (longer >> np.uint64(32))
        octave += 1
        if octave <= least:
            continue
        # Places near the end have no such gram; they also have too few words left.
        border, distance = _borders(grams, place[:len(grams)], left[:len(grams)], period)
        if not len(border):
            continue
        first = np.ones(len(border), bool)  # further borders of the same run add nothing
        first[1:] = (distance[1:] != distance[:-1]) | (border[1:] != border[:-1] + period)
        border, distance = border[first], distance[first]
        tile = np.searchsorted(starts, border, side="right") - 1
        for at, moved, number in zip(border.tolist(), distance.tolist(), tile.tolist()):
            begin, end = int(starts[number]), int(starts[number + 1])
            ahead = words[at:end - moved] != words[at + moved:end]
            behind = (words[begin:at] != words[begin + moved:at + moved])[::-1]
            stop = at + moved + (int(ahead.argmax()) if ahead.any() else len(ahead))
            start = at - (int(behind.argmax()) if behind.any() else len(behind))
            whole = stop - start >= max(MIN_WORDS, MIN_PERIODS * moved)
            if (whole or start == begin or stop == end) and not _is_multiple(words[start:start + moved]):
                yield order[number], start - begin, stop - begin, moved


def _parts(texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """Parts of runs of all texts as text number, start, end and period."""
    words, starts = hash_words(texts)
    waiting: dict[tuple[int, int], list[tuple[int, int, np.ndarray]]] = {}
    waiting_words: Counter[tuple[int, int]] = Counter()

    def solve(octaves: tuple[int, int]) -> Iterator[tuple[int, int, int, int]]:
        tiles = waiting.pop(octaves)
        waiting_words[octaves] = 0
        for number, start, end, period in _solve([t for _, _, t in tiles], *octaves):
            text, offset, _ = tiles[number]
            yield text, offset + start, offset + end, period

    for text in range(len(texts)):
        size = int(starts[text + 1] - starts[text])
        if size < MIN_WORDS:
            continue
        for first, end, *octaves in _tiles(size):
            tiles = waiting.setdefault(tuple(octaves), [])
            tiles.append((text, first, words[starts[text] + first:starts[text] + end]))
            waiting_words[tuple(octaves)] += end - first
            if waiting_words[tuple(octaves)] >= _TOGETHER:
                yield from solve(tuple(octaves))
    for octaves in list(waiting):
        yield from solve(octaves)


def _tile_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(_parts(batch.column("text")))
        text, *numbers = (pa.array([row[i] for row in found], pa.int64()) for i in range(4))
        yield pa.RecordBatch.from_arrays([batch.column("id").take(text), batch.column("digest").take(text), *numbers],
                                         ["id", "digest", "start", "stop", "period"])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All runs of each text: ``id``, ``digest`` (of the text) and ``runs`` by start, then period; texts without runs
    have no row. Rows with equal id and text count as one, different texts under one id each have a row."""
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest"),
                        F.col(text_column).alias("text")).where("text is not null")
    parts = texts.mapInArrow(_tile_parts, StructType([*texts.schema.fields[:2]]).add("start", "long").add("stop", "long")
                             .add("period", "long"))
    by_period = Window.partitionBy("id", "digest", "period").orderBy("start", F.desc("stop"))
    reached = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") + F.col("period") > reached), F.lit(True))
    whole = (parts.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(by_period))
             .groupBy("id", "digest", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    length = F.col("stop") - F.col("start")
    return (whole.where((length >= MIN_WORDS) & (length >= MIN_PERIODS * F.col("period")))
            .groupBy("id", "digest").agg(F.expr(
                "sort_array(collect_list(named_struct('start', start, 'period', period, 'length', stop - start)))")
                .alias("runs"))
            .select("id", "digest", F.expr(f"transform(runs, r -> cast((r.start, r.length, r.period) as {RUN}))")
                    .alias("runs")))


def _without_repeats(text: str | None, runs: list[dict]) -> str:
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, [r["start"] + r["period"] for r in runs], 1)
        np.add.at(change, [r["start"] + r["length"] for r in runs], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the collapsed text; texts whose runs aren't given lie in one tile, which has their runs as a whole."""
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        texts = batch.column("text")
        if "runs" in batch.schema.names:
            runs = batch.column("runs").to_pylist()
        else:
            runs = [[] for _ in texts]
            for text, start, stop, period in sorted(_parts(texts)):
                if stop - start >= max(MIN_WORDS, MIN_PERIODS * period):
                    runs[text].append({"start": start, "length": stop - start, "period": period})
            for found in runs:
                found.sort(key=lambda r: (r["start"], r["period"]))
        collapsed = [_without_repeats(text.as_py(), found) for text, found in zip(texts, runs)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(runs, run_type), pa.array(collapsed, pa.string())],
                                         ["row", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words) and ``collapsed``, the text with one period of each run.

    Words are separated by ASCII white space and joined by one space. Null and empty texts have no runs and the empty
    text. Ids may repeat or be null. Existing columns of the new names are replaced. Only texts longer than a tile are
    shuffled: the others' runs are whole as soon as their tile is solved.
    """
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(text_column).alias("text"),
                       F.col(id_column).alias("_id"))
    one_tile = F.coalesce(F.octet_length("text") <= 2 * _TILE, F.lit(True))  # a word takes two bytes with its space
    runs = find_runs(rows.where(~one_tile), "_id")
    long = rows.where(~one_tile).withColumn("_digest", F.xxhash64("text"))
    long = long.join(runs, F.col("_id").eqNullSafe(runs["id"]) & (F.col("_digest") == runs["digest"]), "left").select(
        "row", "text", F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"))
    schema = StructType([long.schema["row"], long.schema["runs"]]).add("collapsed", "string")
    found = rows.where(one_tile).select("row", "text").mapInArrow(_collapse, schema).unionByName(
        long.mapInArrow(_collapse, schema))
    return found.select("row.*", "runs", "collapsed")


def longest(runs: Column) -> Column:
    """The longest of a text's runs, of equal ones that with the smallest start, then period; null without runs."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    return F.array_max(ranked)["run"]


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", longest(F.col("runs")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
