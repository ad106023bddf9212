"""Documents joined by the Jaccard similarity of their word shingles, through prefixes of token combinations.

A document's tokens are the hashes of its shingles, and its prefix holds the
smallest of them, a random choice that is the same for all documents. A document
goes on only if enough of its prefix occurs elsewhere. Its first tokens index it:
those that few documents share on their own, those that many share in
combinations of two neighbours, for which more tokens are needed. Similar sets
agree in neighbours too, so a document has at most one key a token. Documents that meet under
a key are verified on their whole sets. The lengths are set so that a pair at the
threshold is missed with a chance of one in a thousand million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingroute.llm.components import components, local_hubs
from pingroute.llm.text import sent_if_small, settled
from pingroute.llm.token_files import text_slices
from pingroute.llm.word_hashes import hash_runs, hash_words, mix

#: Tokens in a prefix. Sets with fewer are held whole.
PREFIX = 64
#: Chance that a pair at the threshold shares too few prefix tokens to be found.
LOSS = 1e-9
#: Tokens in the prefixes of more different sets than this are indexed in combinations.
RARE = 100
#: Rounds in which each key's documents meet one of them, before all that are still apart meet each other.
HUB_ROUNDS = 1
#: Documents on each side of a comparison of whole sets in one task.
PART_ROWS = 256
#: So many ids are sent to all tasks rather than the texts shuffled to them; they take about 150 MB.
SENT_IDS = 4_000_000


def shared_tokens(percent: int, prefix: int = PREFIX, loss: float = LOSS) -> int:
    """Prefix tokens that a pair at the threshold has in common, but for a chance of ``loss``."""
    p, below, count = percent / 100, 0.0, 0
    while True:
        below += math.comb(prefix, count) * p ** count * (1 - p) ** (prefix - count)
        if below > loss:
            return max(count, 1)
        count += 1


def indexed_tokens(percent: int, loss: float = LOSS) -> int:
    """Tokens to index so that a pair at the threshold has two neighbours in common there, but for a chance of ``loss``."""
    p, common, other, count = percent / 100, 0.0, 1.0, 0  # chances that none were met yet, by the last token
    while common + other > loss:
        common, other, count = other * p, (common + other) * (1 - p), count + 1
    return count


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, end to end, and their bounds; a shorter text is one shingle."""
    words, bounds = hash_words(texts, lower=True)
    counts = np.diff(bounds)
    sizes = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(text)) - np.repeat(ends - sizes, sizes) + bounds[:-1][text]
    hashes = hash_runs(words, starts, np.minimum(width, counts[text]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(sizes)))]).astype(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _prefixes(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and the prefix."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            hashes, bounds = shingle_sets(batch.column("text"), width)
            sizes = np.diff(bounds)
            padded = np.append(hashes, np.uint64(0))  # reduceat needs a place for empty sets at the end
            sums = [np.where(sizes > 0, np.add.reduceat(mix(padded + np.uint64(seed)), bounds[:-1]), 0).astype(np.uint64)
                    for seed in (1, 2)]
            short = np.minimum(sizes, PREFIX)
            ends = np.cumsum(short)
            places = np.arange(short.sum()) + np.repeat(bounds[:-1] - (ends - short), short)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n": pa.array(sizes, pa.int64()), "d1": pa.array(sums[0].view(np.int64)),
                "d2": pa.array(sums[1].view(np.int64)), "prefix": _lists(hashes[places], np.append(0, ends))})
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"id {kind}, n bigint, d1 bigint, d2 bigint, prefix array<bigint>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "tokens": _lists(*shingle_sets(batch.column("text"), width))})
    return docs.mapInArrow(rows, f"id {docs.schema['id'].dataType.simpleString()}, tokens array<bigint>")


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, id) of every set that shares enough prefix tokens with others to have a partner."""
    tokens = sets.select("id", "n", F.posexplode("prefix").alias("place", "token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    least = F.least(F.lit(shared_tokens(percent)), F.ceil(F.col("n") * percent / 100))
    first = F.when(F.col("place") < indexed_tokens(percent), F.struct("place", "token", "df"))
    lists = (tokens.join(shared, "token").groupBy("id", "n").agg(
        F.count("*").alias("shared"), F.sort_array(F.collect_list(first)).alias("r")).where(F.col("shared") >= least))

    def key(token: Column, place: Column) -> Column:
        following = F.get("r", place + 1)
        neighbours = (following["place"] == token["place"] + 1) & (following["df"] > RARE)
        return F.when(token["df"] <= RARE, token["token"]).when(neighbours, F.xxhash64(token["token"], following["token"]))

    return lists.select("id", F.explode(F.array_distinct(F.array_compact(F.transform("r", key)))).alias("key"))


def _verified(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; prefixes are compared first, being much shorter."""
    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"s{side}")), side)
        return pairs.withColumn("common", F.size(F.array_intersect("sa", "sb")))

    least = F.least(F.lit(shared_tokens(percent)), F.ceil(F.greatest(F.size("sa"), F.size("sb")) * percent / 100))
    likely = both(pairs, prefixes, "prefix").where(F.col("common") >= least).select("a", "b")
    union = F.size("sa") + F.size("sb") - F.col("common")
    return both(likely, sets, "tokens").where(100 * F.col("common") >= percent * union).select("a", "b")


def _common(x: pa.Array, y: pa.Array) -> np.ndarray:
    """Sizes of the intersections of all lists of ``x`` with all of ``y``."""
    values = [side.flatten().to_numpy() for side in (x, y)]
    owners = [np.repeat(np.arange(len(side)), side.value_lengths().to_numpy()) for side in (x, y)]
    shared = np.intersect1d(*values)
    common = np.zeros((len(x), len(y)), np.float32)
    places = [np.searchsorted(shared, v) for v in values]
    places = [np.where((p < len(shared)) & (shared[np.minimum(p, len(shared) - 1)] == v), p, -1) if len(shared) else
              np.full(len(v), -1) for p, v in zip(places, values)]
    for start in range(0, len(shared), 4096):
        held = []
        for side, place, owner in zip((x, y), places, owners):
            chosen = (place >= start) & (place < start + 4096)
            held.append(np.zeros((len(side), min(4096, len(shared) - start)), np.float32))
            held[-1][owner[chosen], place[chosen] - start] = 1
        common += held[0] @ held[1].T
    return common


def _met(open_keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among all documents that share a key with one another, directly or through others.

    Such a family is cut into parts of about :data:`PART_ROWS` documents, and
    every two parts are compared in a task of their own; only the links leave it.
    """
    families = components(open_keys.select(F.col("hub.id").alias("a"), F.col("id").alias("b")))
    parts = families.groupBy("component").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    rows = (families.join(parts, "component").join(sets, "id").withColumnRenamed("component", "family")
            .withColumn("part", F.pmod(F.xxhash64("id"), "parts")))
    low = F.sequence(F.lit(0).cast("bigint"), F.col("part"))
    high = F.sequence(F.col("part"), F.col("parts") - 1)
    both = rows.select("family", F.explode(high).alias("q"), F.col("part").alias("p"), "id", "tokens",
                       F.lit(False).alias("second")).select("family", "p", "q", "id", "tokens", "second").union(
        rows.select("family", F.explode(low).alias("p"), F.col("part").alias("q"), "id", "tokens",
                    F.lit(True).alias("second")).where("p < q"))

    def compared(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        second, ids = rows.column("second").to_numpy(), rows.column("id").to_numpy()
        tokens = rows.column("tokens").combine_chunks()
        one, two = np.flatnonzero(~second), np.flatnonzero(second)
        if rows.num_rows and rows.column("p")[0] == rows.column("q")[0]:
            two = one
        sizes = tokens.value_lengths().to_numpy().astype(np.int64)
        common = _common(tokens.take(pa.array(one)), tokens.take(pa.array(two))).astype(np.int64)
        a, b = np.nonzero(100 * common >= percent * (sizes[one][:, None] + sizes[two][None, :] - common))
        hubs = local_hubs(one[a], two[b], ids)
        linked = np.flatnonzero(hubs != ids)
        return pa.table({"a": pa.array(hubs[linked]), "b": pa.array(ids[linked])})

    kind = sets.schema["id"].dataType.simpleString()
    return both.groupBy("family", "p", "q").applyInArrow(compared, f"a {kind}, b {kind}")


def join_similar(docs: DataFrame, width: int = 4, percent: int = 85, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` hundredths or more; ``component_id`` is the
    smallest id reachable by links. Documents without words link with nothing,
    nor do rows without an id, whose component is null. Rows with one id count
    as one document. Equal sets are joined first and go on as a single set, so
    copies cost nothing further. Below about 65 hundredths prefixes are too short.
    """
    if indexed_tokens(percent) > PREFIX:
        raise ValueError(f"{percent} is too low a similarity for prefixes of {PREFIX} tokens")
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = settled(_prefixes(chosen, width))
    digest = ["n", "d1", "d2"]
    classes = settled(found.where("n > 0 and id is not null").groupBy(*digest).agg(
        F.min("id").alias("id"), F.any_value("prefix").alias("prefix")))
    keys = settled(_keys(classes, percent))
    members = keys.select("id").distinct()
    prefixes = classes.join(members, "id").select("id", "prefix")
    sets = settled(_sets(chosen.join(sent_if_small(members, most=SENT_IDS), "id", "left_semi"), width))
    links: list[DataFrame] = []
    groups = None
    for turn in range(HUB_ROUNDS + 1):
        placed = keys.withColumn("component", F.col("id")) if groups is None else keys.join(
            groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        hubs = placed.groupBy("key").agg(
            F.min(F.struct("id", "component")).alias("hub"), F.min("component").alias("low"),
            F.max("component").alias("high")).where("low < high").select(F.col("key"), "hub")
        open_keys = settled(placed.join(hubs, "key"))
        if open_keys.isEmpty():
            break
        if turn < HUB_ROUNDS:
            pairs = open_keys.where("component != hub.component").select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
            links.append(settled(_verified(pairs.distinct(), prefixes, sets, percent)))
            # The hub has met all others of its key.
            keys = open_keys.where("id != hub.id").select("id", "key")
        else:
            links.append(settled(_met(open_keys, sets, percent)))
        groups = settled(components(reduce(DataFrame.union, links)))
    classes = classes.select(*[F.col(c).alias(f"_{c}") for c in digest], F.col("id").alias("_id"))
    same: Column = reduce(lambda x, y: x & y, [F.col(c) == F.col(f"_{c}") for c in digest])
    result = found.join(classes, same & F.col("id").isNotNull(), "left")
    if groups is not None:
        result = result.join(groups.select(F.col("id").alias("_id"), "component"), "_id", "left")
    else:
        result = result.withColumn("component", F.col("_id"))
    return result.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                         F.coalesce("component", "_id", "id").alias("component_id"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar documents, that with the smallest id; columns unchanged.

    Rows without an id can't be told apart and all stay.
    """
    groups = join_similar(docs, width, percent, doc_id, text).where(F.col(doc_id).isNotNull())
    marks = settled(groups.groupBy(doc_id).agg(
        F.bool_or(F.col(doc_id) == F.col("component_id")).alias("first"), F.count("*").alias("rows")))
    # Most texts stay where they are: only the ids that go, or that several rows share, are looked up.
    others = marks.where("not first or rows > 1").select(doc_id)
    kept = docs.join(sent_if_small(others, most=SENT_IDS), doc_id, "left_anti").select(*docs.columns)
    repeated = marks.where("first and rows > 1").select(doc_id)
    if repeated.isEmpty():
        return kept
    one = docs.join(sent_if_small(repeated, most=SENT_IDS), doc_id, "left_semi").dropDuplicates([doc_id])
    return kept.union(one.select(*docs.columns))
