"""Places a device returns to: squares of a fine grid visited on several days, joined where they touch."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["device_id", "cell_lat", "cell_lon"]
#: Squares a degree.
_PER_DEGREE = 1000.0


def _touching(cells: pa.Table) -> pa.Table:
    """The smallest square that each square of one device is linked to through touching ones."""
    waiting = set(zip(cells["cell_lat"].to_pylist(), cells["cell_lon"].to_pylist()))
    place = {}
    for start in sorted(waiting):  # the first square of a place that is met is its smallest
        if start not in waiting:
            continue
        waiting.remove(start)
        found = [start]
        while found:
            lat, lon = at = found.pop()
            place[at] = start
            near = {(lat + i, lon + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & waiting
            waiting -= near
            found += near
    squares = list(place)
    columns = [[s[0] for s in squares], [s[1] for s in squares], [place[s][0] for s in squares], [place[s][1] for s in squares]]
    device = pa.array([cells["device_id"][0].as_py()] * len(squares), pa.string())
    return pa.table([device, *(pa.array(c, pa.int32()) for c in columns)], [*CELL, "place_lat", "place_lon"])


def returning_places(tracks: DataFrame, min_days: int = 3) -> DataFrame:
    """Per device its places, each named by its smallest square, with visits and mean position.

    Positions are first summed by square and day. Only squares visited on ``min_days`` days come together by device, one
    row each, so their number is bounded by the area a device moves in.
    """
    daily = tracks.groupBy("device_id", F.floor(F.col("latitude") * _PER_DEGREE).cast("int").alias("cell_lat"),
                           F.floor(F.col("longitude") * _PER_DEGREE).cast("int").alias("cell_lon"), "day").agg(
        F.count(F.lit(1)).alias("points"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude"))
    frequented = daily.groupBy(*CELL).agg(F.count(F.lit(1)).alias("days")).where(F.col("days") >= min_days).drop("days")
    places = frequented.groupBy("device_id").applyInArrow(
        _touching, "device_id string, cell_lat int, cell_lon int, place_lat int, place_lon int")
    points = F.sum("points")
    return (daily.join(places, CELL).groupBy("device_id", "place_lat", "place_lon")
            .agg(F.count_distinct("cell_lat", "cell_lon").alias("cells"), F.count_distinct("day").alias("days"),
                 points.alias("points"), (F.sum("latitude") / points).alias("latitude"),
                 (F.sum("longitude") / points).alias("longitude"))
            .withColumnsRenamed({"place_lat": "cell_lat", "place_lon": "cell_lon"}))
