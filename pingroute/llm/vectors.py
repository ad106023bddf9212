"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two unit vectors close to each other lie close on almost every random line,
others on some lines only. Vectors are sorted along the first line into cells,
and only vectors of the same or neighbouring cells are compared: for each pair,
the lines are counted on which it falls into a window centred on the query, and
pairs with enough collisions are verified by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute.llm.components import components, local_hubs
from pingroute.llm.text import settled

LINES = 20
#: Half a window, and the width of a cell, in standard deviations of the difference of two vectors at the threshold.
WINDOW = 2.5
CELL = 4.0
#: Chance that a pair at the threshold gets enough collisions.
RECALL = 0.999
#: Rows of one side of a comparison; fuller cells are cut into parts that are compared two by two.
PART_ROWS = 2048


def least_collisions(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that pairs at the threshold reach with probability ``recall``."""
    hit = math.erf(window / math.sqrt(2))
    reached, count = 0.0, lines + 1
    while reached < recall:
        count -= 1
        reached += math.comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
    return count


def _lines(width: int, count: int) -> np.ndarray:
    return np.random.default_rng(width).standard_normal((width, count))


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _close_pairs(x: np.ndarray, y: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of ``x`` and ``y`` that pass the collision count and the cosine."""
    lines = _lines(x.shape[1], LINES)
    px, py = (x @ lines).astype(np.float32), (y @ lines).astype(np.float32)
    half, needed = np.float32(WINDOW * math.sqrt(2 - 2 * least)), least_collisions()
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(x), 256):
        block = px[start:start + 256]
        hits = np.zeros((len(block), len(y)), np.uint8)
        for k in range(LINES):
            hits += np.abs(block[:, k, None] - py[None, :, k]) <= half
        i, j = np.nonzero(hits >= needed)
        if same:
            i, j = i[j > i + start], j[j > i + start]
        for at in range(0, len(i), 1 << 16):  # pairs of large groups are verified in portions
            a, b = i[at:at + (1 << 16)] + start, j[at:at + (1 << 16)]
            near = np.einsum("ij,ij->i", x[a], y[b]) >= least
            found.append((a[near], b[near]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def link_near(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", label: str = "label",
              embedding: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Only vectors with equal labels are compared. Rows whose id, label or vector
    is null, whose vector is zero or holds null or non-finite numbers, and
    vectors of another length than the rest of their label link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("v"))
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        finite & F.exists("v", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("label", "v").agg(
        F.min("id").alias("hub"), F.count_distinct("id").alias("copies"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                along = _unit(part.column("v")) @ _lines(int(size), LINES)[:, 0]
                cell = np.floor(along / (CELL * math.sqrt(2 - 2 * least))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([int(size)] * len(cell), pa.int32()),
                                                  pa.array(cell)], [*part.schema.names, "width", "cell"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("label", "id")}
    cells = settled(distinct.mapInArrow(placed, f"label {kinds['label']}, v array<double>, hub {kinds['id']}, "
                                                "copies bigint, width int, cell bigint"))
    near = settled(_compare(cells, least, kinds["id"]))
    groups = components(near.select(F.col("hub").alias("a"), F.col("linked").alias("b")))
    totals = near.groupBy("hub").agg(F.sum("n").alias("others"))
    nodes = distinct.select("label", "v", "hub", "copies").join(totals, "hub", "left").join(
        groups, F.col("hub") == F.col("id"), "left").select(
        F.col("label").alias("_label"), F.col("v").alias("_v"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "hub").alias("component_id"))
    found = rows.withColumn("usable", usable).join(
        nodes, F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")), "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _compare(cells: DataFrame, least: float, id_type: str) -> DataFrame:
    """Links of the distinct vectors in ``cells``: per vector and comparison the linked copies and one linked id.

    Each cell is cut into parts of about :data:`PART_ROWS` rows. Every part meets
    the parts of its own and of the next cell, one task at a time.
    """
    keys = ["label", "width"]
    counts = cells.groupBy(*keys, "cell").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    rows = cells.join(counts, [*keys, "cell"]).withColumn("part", F.pmod(F.xxhash64("hub"), "parts")).drop("parts")
    parts = counts.select(*keys, "cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    others = parts.select(*keys, F.col("cell").alias("cell2"), F.col("part").alias("part2"))
    meetings = (parts.withColumn("cell2", F.explode(F.array("cell", F.col("cell") + 1))).join(others, [*keys, "cell2"])
                .where("cell2 > cell or part2 >= part"))
    meeting = [*keys, "cell", "part", "cell2", "part2"]
    first = rows.join(meetings, [*keys, "cell", "part"]).select(*meeting, "v", "hub", "copies", F.lit(False).alias("second"))
    second = (rows.withColumnsRenamed({"cell": "cell2", "part": "part2"}).join(meetings, [*keys, "cell2", "part2"])
              .where("cell2 > cell or part2 > part")
              .select(*meeting, "v", "hub", "copies", F.lit(True).alias("second")))

    def compared(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        second = rows.column("second").to_numpy()
        ids = rows.column("hub").to_numpy()
        copies, unit = rows.column("copies").to_numpy(), _unit(rows.column("v").combine_chunks())
        one, two = np.flatnonzero(~second), np.flatnonzero(second)
        alone = rows.num_rows and rows.column("cell")[0] == rows.column("cell2")[0] and (
            rows.column("part")[0] == rows.column("part2")[0])
        a, b = _close_pairs(unit[one], unit[one if alone else two], least, same=bool(alone))
        a, b = one[a], (one if alone else two)[b]
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(n)
        return pa.table({"hub": pa.array(ids[linked]), "linked": pa.array(local_hubs(a, b, ids)[linked]),
                         "n": pa.array(n[linked].astype(np.int64))})

    return first.union(second).groupBy(*meeting).applyInArrow(compared, f"hub {id_type}, linked {id_type}, n bigint")
