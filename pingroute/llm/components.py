"""Connected components of a table of links, by repeated joins of small edge tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute.llm.text import settled


#: Links that one task handles with ease.
ROWS_PER_TASK = 500_000


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``id``, ``component``) per id in ``links``: the smallest id it is connected with.

    Alternates between hanging each node's larger neighbours on its smallest one
    and doing the same with its smaller neighbours, until every component is a
    star around its smallest id. The number of rounds grows with the logarithm
    of a component's size; no component is gathered in one place.
    """
    edges = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    # Few links in many partitions would cost more in files than in data.
    width = 1 + edges.count() // ROWS_PER_TASK
    edges, seen = edges.coalesce(width), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = settled(large.distinct().coalesce(width))
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settled(small.union(root).distinct().coalesce(width))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def local_hubs(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id it is connected with by the pairs (a, b)."""
    hub = ids.copy()
    while True:
        low = np.minimum(hub[a], hub[b])
        new = hub.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == hub).all():
            return hub
        hub = new
