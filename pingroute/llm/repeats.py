"""Removing passages that already occur earlier in the corpus, found through difference-cover anchors.

Hashing every window of every text would multiply the corpus. Instead, short
windows are hashed at some places only: those whose number, modulo a period,
lies in a difference cover. For any two places there is a shift below the period
that puts both on the cover, so two equal long windows always hold two equal
anchors at the same distance. Only long windows around anchors that occur twice
are then hashed and compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingroute.llm.token_files import text_slices
from pingroute.llm.word_hashes import hash_runs, hash_words

PERIOD = 13
#: All differences modulo the period occur between two of these.
COVER = (0, 1, 3, 9)

_OFFER = ("bucket int, hashes array<bigint>, ids array<bigint>, rows array<bigint>, places array<int>,"
          " known_rows array<bigint>, known_places array<int>")
_REPLY = "block int, rows array<bigint>, places array<int>"


def _dealt(group: np.ndarray, columns: dict[str, np.ndarray], name: str) -> dict[str, pa.Array]:
    """One row per group that occurs, with the group's values of each column as lists."""
    order = np.argsort(group, kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    bounds = pa.array(np.append(starts, len(order)).astype(np.int32))
    return {name: pa.array(found.astype(np.int32))} | {
        c: pa.ListArray.from_arrays(bounds, pa.array(v[order])) for c, v in columns.items()}


def _later(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, all_of_them: bool) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the entries whose hash occurs earlier (or, ``all_of_them``, elsewhere), and of each hash's first entry."""
    order = np.lexsort((places, ids, hashes))
    h, same_as_last = hashes[order], np.zeros(len(order), bool)
    same_as_last[1:] = h[1:] == h[:-1]
    again = same_as_last.copy()
    if all_of_them:
        again[:-1] |= same_as_last[1:]
    else:  # repeated rows share id and place; none of them is earlier
        group = np.maximum.accumulate(np.where(same_as_last, 0, np.arange(len(order))))
        again &= (ids[order] != ids[order][group]) | (places[order] != places[order][group])
    marks, first = np.zeros(len(order), bool), np.zeros(len(order), bool)
    marks[order], first[order] = again, ~same_as_last
    return marks, first


def _offer(hashes: np.ndarray, ids: np.ndarray, rows: np.ndarray, places: np.ndarray, groups: int,
           all_of_them: bool) -> pa.Table:
    """What a task tells about its windows: the earliest of each hash, and which ones it already knows to be repeats."""
    known, first = _later(hashes, ids, places, all_of_them)
    if not all_of_them:  # different texts under one id can share the earliest place; each must hear of earlier windows
        first = ~known
    bucket = (hashes % np.uint64(groups)).astype(np.int64)
    table = pa.table(_dealt(bucket[first], {"hashes": hashes[first].view(np.int64), "ids": ids[first],
                                            "rows": rows[first], "places": places[first]}, "bucket"))
    lists = [pa.array([[]] * table.num_rows, t) for t in (pa.list_(pa.int64()), pa.list_(pa.int32()))]
    if table.num_rows:  # one of the rows carries what is known
        lists = [pa.concat_arrays([pa.array([v[known]], x.type), x.slice(1)]) for v, x in zip((rows, places), lists)]
    return table.append_column("known_rows", lists[0]).append_column("known_places", lists[1])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy()


def _replies(offers: DataFrame, groups: int, all_of_them: bool) -> DataFrame:
    """Brings equal hashes together and returns the repeats to the blocks of texts they come from."""
    def settle(table: pa.Table) -> pa.Table:
        rows, places = _flat(table, "rows"), _flat(table, "places")
        again, _ = _later(_flat(table, "hashes"), _flat(table, "ids"), places, all_of_them)
        rows = np.concatenate([rows[again], _flat(table, "known_rows")])
        places = np.concatenate([places[again], _flat(table, "known_places")])
        return pa.table(_dealt(rows % groups, {"rows": rows, "places": places}, "block"))
    return offers.groupBy("bucket").applyInArrow(settle, _REPLY)


def _hits(texts: pa.Table, replies: pa.Table, bounds: np.ndarray) -> np.ndarray:
    """Numbers of the words, counted over all texts, that the replies name."""
    order = np.argsort(own := texts.column("row").to_numpy(), kind="stable")
    rows, places = _flat(replies, "rows"), _flat(replies, "places")
    first, last = (np.searchsorted(own[order], rows, side) for side in ("left", "right"))
    found = [bounds[order[first[last > first + k] + k]] + places[last > first + k]
             for k in range(int((last - first).max(initial=0)))]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _spread(starts: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """Marks of all places in any of the stretches [start, end)."""
    return np.cumsum(np.bincount(starts, minlength=total + 1) - np.bincount(ends, minlength=total + 1))[:total] > 0


def drop_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay.

    A word goes if a run of ``window`` words that covers it also starts earlier,
    in a document with a smaller id or further up in its own; this is judged on
    the texts as given. ``kept`` joins the rest by single spaces. Null texts are
    empty; rows without an id come before all others and count as one document,
    like all rows that share an id: of their windows, those further up in their
    text are earlier, and those at the same place are not earlier than each other.
    """
    if window < PERIOD + 1:
        raise ValueError(f"window must have more than {PERIOD} words")
    short = window - PERIOD + 1
    # Texts and hashes are both dealt into as many groups as there are shuffle partitions.
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit(""))
    row = F.xxhash64(F.col(doc_id), body).bitwiseAND(F.lit((1 << 62) - 1))
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), body.alias("text"), row.alias("row"))
    blocks = texts.withColumn("block", (F.col("row") % groups).cast("int"))
    lowest = np.iinfo(np.int64).min

    def ids_of(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        return table.column("id").fill_null(lowest).to_numpy()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            words, bounds = hash_words(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            place = np.arange(len(words)) - bounds[:-1][owner]
            at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (np.arange(len(words)) + short <= bounds[1:][owner]))
            rows = batch.column("row").to_numpy()
            yield from _offer(hash_runs(words, at, short), np.zeros(len(at), np.int64), rows[owner[at]],
                              place[at].astype(np.int32), groups, True).to_batches()

    def windows(texts: pa.Table, replies: pa.Table) -> pa.Table:
        words, bounds = hash_words(texts.column("text").combine_chunks())
        owner = np.repeat(np.arange(texts.num_rows), np.diff(bounds))
        hits = _hits(texts, replies, bounds)
        near = _spread(np.maximum(hits - (PERIOD - 1), bounds[:-1][owner[hits]]), hits + 1, len(words))
        at = np.flatnonzero(near & (np.arange(len(words)) + window <= bounds[1:][owner]))
        return _offer(hash_runs(words, at, window), ids_of(texts)[owner[at]], texts.column("row").to_numpy()[owner[at]],
                      (at - bounds[:-1][owner[at]]).astype(np.int32), groups, False)

    def cleaned(texts: pa.Table, replies: pa.Table) -> pa.Table:
        split = [t.encode().split() for t in texts.column("text").to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
        hits = _hits(texts, replies, bounds)
        gone = _spread(hits, hits + window, int(bounds[-1]))
        removed = [int(gone[a:b].sum()) for a, b in zip(bounds, bounds[1:])]
        kept = [b" ".join(s if not n else [w for w, g in zip(s, gone[a:a + len(s)].tolist()) if not g])
                for s, n, a in zip(split, removed, bounds)]
        return pa.table({"id": texts.column("id"), "n_words": pa.array(np.diff(bounds)),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    def with_replies(replies: DataFrame, body, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(body, schema)

    repeated = _replies(texts.mapInArrow(anchors, _OFFER), groups, True)
    again = _replies(with_replies(repeated, windows, _OFFER), groups, False)
    result = with_replies(again, cleaned, "id bigint, n_words bigint, n_removed bigint, kept string")
    return result.withColumnRenamed("id", doc_id)
