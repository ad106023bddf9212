"""Ranked lexical search: the documents that share the rarest terms with an item, longer documents counting less.

Documents are indexed in shards. A shard's index is a K2-treap over its terms and documents (:mod:`pingroute.llm.treap`),
which finds an item's best documents without scoring all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from pingroute.llm.token_files import text_slices
from pingroute.llm.treap import Treap, build
from pingroute.llm.word_hashes import hash_words
from pingroute.session import stored

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; other bytes become spaces.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)

#: A shard is closed at this many documents or terms (with repeats).
_SHARD_DOCS, _SHARD_TERMS = 8192, 1 << 21
#: Text cut into terms at once; the arrays that lead to their hashes take many times as much.
_TEXT_BYTES = 1 << 20
#: Items searched together; the driver holds the terms of one such block at a time.
_BLOCK = 2000

_INDEX = ("ids array<bigint>, terms binary, term_rows binary, term_docs binary, depth int, bits binary, maxima binary, "
          "impacts binary")
_MISSING = np.iinfo(np.int64).min


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in lower case (A-Z only) and the place of each text's first term, with the total at the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    plain = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, np.uint8)])
    return hash_words(pa.LargeStringArray.from_buffers(len(texts), offsets, plain, offset=texts.offset), lower=True)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", _TEXT_BYTES):
        sizes = np.diff(term_hashes(batch.column("text"))[1])
        yield pa.RecordBatch.from_pydict({"docs": [int(np.count_nonzero(sizes))], "terms": [int(sizes.sum())]})


def _impact(count: np.ndarray, size: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """How much a term counts that occurs ``count`` times in a document of ``size`` terms, in millionths."""
    longer = 50 + (50 * size * docs) // terms  # 100 for a document of average length
    return (1_000_000_000 * count) // (1000 * count + 20 * longer)


def _shard(ids: list[pa.Array], hashes: list[np.ndarray], sizes: list[np.ndarray], docs: int, terms: int) -> dict:
    size = np.concatenate(sizes)
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    cell, count = np.unique(term * len(size) + np.repeat(np.arange(len(size)), size), return_counts=True)
    term, doc = np.divmod(cell, len(size))
    frequency = np.bincount(term, minlength=len(vocabulary))
    rows = np.empty(len(vocabulary), np.int64)
    rows[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))  # frequent terms side by side share cells
    impacts = _impact(count, size[doc], docs, terms)
    depth, bits, maxima, order = build(rows[term], doc, impacts)
    return {"ids": pa.concat_arrays(ids).to_pylist(), "terms": vocabulary.tobytes(),
            "term_rows": rows.astype(np.int32).tobytes(), "term_docs": frequency.astype(np.int32).tobytes(), "depth": depth,
            "bits": bits.tobytes(), "maxima": maxima.tobytes(), "impacts": impacts[order].astype(np.int32).tobytes()}


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, int]:
    """The index of all documents, one row a shard, and the number of documents that have terms. Ids are whole numbers."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n_docs, n_terms = texts.select("text").mapInArrow(_sizes, "docs bigint, terms bigint").agg(
        F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        ids, hashes, sizes = [], [], []

        def close() -> pa.RecordBatch:
            row = _shard(ids, hashes, sizes, n_docs, n_terms)
            for waiting in (ids, hashes, sizes):
                waiting.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("ids", pa.list_(pa.int64())), ("terms", pa.binary()), ("term_rows", pa.binary()),
                            ("term_docs", pa.binary()), ("depth", pa.int32()), ("bits", pa.binary()),
                            ("maxima", pa.binary()), ("impacts", pa.binary())])
        for batch in text_slices(batches, "text", _TEXT_BYTES):
            found, starts = term_hashes(batch.column("text"))
            size = np.diff(starts)
            kept = size > 0
            if kept.any():
                ids.append(batch.column("id").filter(pa.array(kept)))
                hashes.append(found)
                sizes.append(size[kept])
            if sum(map(len, ids)) >= _SHARD_DOCS or sum(map(len, hashes)) >= _SHARD_TERMS:
                yield close()
        if ids:
            yield close()

    return stored(texts.mapInArrow(index, _INDEX), "index"), n_docs


def _search_block(index: DataFrame, n_docs: int, items: list[Row], count: int) -> DataFrame:
    """The best documents of one block of items, with the items' numbers in the block."""
    hashes, starts = term_hashes(pa.array([item["text"] for item in items], pa.string()))
    asked = np.unique(hashes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, docs in zip(*(batch.column(c) for c in ("terms", "term_docs"))):
                _, ours, theirs = np.intersect1d(asked, np.frombuffer(terms.as_py(), np.uint64), True, True)
                yield pa.RecordBatch.from_pydict({"term": ours, "docs": np.frombuffer(docs.as_py(), np.int32)[theirs]
                                                  .astype(np.int64)})

    weights = np.zeros(len(asked), np.int64)
    for term, docs in (index.select("terms", "term_docs").mapInArrow(frequencies, "term bigint, docs bigint")
                       .groupBy("term").agg(F.sum("docs")).collect()):  # at most the block's terms
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs + 1)))
    wanted = [np.searchsorted(asked, np.unique(hashes[a:b])) for a, b in zip(starts[:-1], starts[1:])]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
        for batch in batches:
            for row in range(batch.num_rows):  # one shard at a time, as a batch can hold many
                shard = batch.slice(row, 1).to_pylist()[0]
                treap = Treap(shard["depth"], shard["bits"], shard["maxima"],
                              np.frombuffer(shard["impacts"], np.int32).astype(np.int64))
                ids = np.array([_MISSING if i is None else i for i in shard["ids"]], np.int64)
                _, ours, theirs = np.intersect1d(asked, np.frombuffer(shard["terms"], np.uint64), True, True)
                rows = np.full(len(asked), -1, np.int64)
                rows[ours] = np.frombuffer(shard["term_rows"], np.int32)[theirs]
                for number, terms in enumerate(wanted):
                    terms = terms[(rows[terms] >= 0) & (weights[terms] > 0)]
                    if not len(terms):
                        continue
                    docs, scores = best[number]
                    least = int(scores[-1]) if len(scores) == count else 1
                    found, sums = treap.best(rows[terms], weights[terms], count, least)
                    docs, scores = np.concatenate([docs, ids[found]]), np.concatenate([scores, sums])
                    order = np.lexsort((docs, -scores))[:count]
                    best[number] = docs[order], scores[order]
        for number, (docs, scores) in enumerate(best):
            if len(docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), number)), pa.array(docs, mask=docs == _MISSING), pa.array(scores)],
                    ["number", "doc_id", "score"])

    return index.mapInArrow(search, "number bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents for each item (``item_id``, ``text``) with ``rank`` from 1 and ``score``.

    A term's score grows with its rarity and its share of the document; only documents with a score above 0 are
    returned, equal scores by ascending ``doc_id``. Null and empty texts match nothing. Every row counts as a document
    or item of its own, also if ids repeat. Items are searched in blocks, each against the whole index.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType
    index, n_docs = build_index(docs)
    result = None
    for block in batched(items.select("item_id", "text").toLocalIterator(), _BLOCK):
        found = _search_block(index, n_docs, list(block), count).withColumn("part", F.spark_partition_id() % 256)
        for group in (["number", "part"], ["number"]):  # in two steps, since every task finds its own best
            best_first = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("doc_id"))
            found = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)
        names = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(block)],
                                      found.select("number").schema.add("item_id", item_type))
        ranked = found.join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score")
        result = ranked if result is None else result.unionByName(ranked)
    if result is None:
        empty = items.select("item_id").where("false")
        result = empty.selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score")
    return result
