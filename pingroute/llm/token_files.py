"""Tokenised corpora as files of wavelet matrices, in ascending order of the documents' ids."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingroute.llm.wavelet import WaveletMatrix

#: A shard is closed once it holds this many ids; its last document always fits in.
SHARD_IDS = 1 << 22
_TEXT_BYTES = 8 << 20
#: Different words whose ids a Python worker remembers from task to task.
REMEMBERED = 1_000_000
#: Words given to the tokenizer at once; its results take far more memory than the ids.
_WORDS = 200
#: Stands between words that are given to the tokenizer as one text.
_MARK = "\x1f"
_known: dict[str, KnownWords] = {}

_SHARD = ("part int, shard int, doc_ids array<bigint>, ends array<bigint>, n_ids bigint, zeros array<bigint>,"
          " planes binary")


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = _TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text, so that memory doesn't follow row counts."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class KnownWords:
    """The ids of the words met so far, one after another in ``ids``; ``places`` numbers the words."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._mark = self._encoded([_MARK])[0]
        self.places: dict[str, int] = {}
        self.ids, self.sizes = np.array([], np.uint32), np.array([], np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenized(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a few words and the number of ids of each; one text of them all costs far less than a text each."""
        if len(self._mark) == 1:
            ids = self._encoded([f" {_MARK} ".join(words)])[0]
            marks = np.flatnonzero(ids == self._mark[0])
            if len(marks) == len(words) - 1:  # more if the words hold marks themselves
                return np.delete(ids, marks), np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        found = self._encoded(words)
        return np.concatenate(found), np.array([len(ids) for ids in found], np.int64)

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each of these different words, and the ids and sizes of all numbered words."""
        number = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(number < 0)
        if not len(unknown):
            return number, self.ids, self.sizes
        new = [words[i] for i in unknown.tolist()]
        found = [self._tokenized(new[i:i + _WORDS]) for i in range(0, len(new), _WORDS)]
        ids, sizes = (np.concatenate([known, *parts]) for known, parts in zip((self.ids, self.sizes), zip(*found)))
        number[unknown] = np.arange(len(self.sizes), len(sizes))
        if len(self.places) < REMEMBERED:
            self.places.update(zip(new, range(len(self.sizes), len(sizes))))
            self.ids, self.sizes = ids, sizes
        return number, ids, sizes


def word_encoder(tokenizer_file: str):
    """A function from an Arrow array of texts to their ids and the number of ids of each text.

    The tokenizer cuts at white space before anything else, so each different
    word of a slice is encoded once and its ids are copied to all its places.
    """
    if tokenizer_file not in _known:
        _known[tokenizer_file] = KnownWords(tokenizer_file)
    known = _known[tokenizer_file]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        offsets = split.offsets.to_numpy()
        coded = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        number, ids, sizes = known.look_up(coded.dictionary.to_pylist())
        starts = (np.cumsum(sizes) - sizes)[number]
        word, sizes = coded.indices.to_numpy(zero_copy_only=False), sizes[number]
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        places = np.arange(ends[-1]) + np.repeat(starts[word] - ends[:-1], sizes[word])
        return ids[places], np.diff(ends[offsets - offsets[0]])

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, bits: int = 16,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document, append ``end_id`` to each and write shards in ascending order of ``doc_id``.

    Null texts count as empty, null ids come first, and rows with equal ids stay
    together. ``bits`` must hold the tokenizer's largest id. A shard is one row
    of the Parquet files under ``path``.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, shard = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, pa.Array, np.ndarray]] = []

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate([h[0] for h in held]), bits)
            keys = pa.concat_arrays([h[1] for h in held])
            ends = np.cumsum(np.concatenate([h[2] for h in held]))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays([0, len(keys)], keys),
                "ends": pa.ListArray.from_arrays([0, len(ends)], pa.array(ends, pa.int64())),
                "n_ids": pa.array([matrix.size], pa.int64()), "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
                "planes": pa.array([matrix.to_bytes()], pa.binary())})

        for batch in text_slices(batches, "text"):
            ids, sizes = encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(np.uint16 if bits <= 16 else np.uint32)
            held.append((ids, batch.column("doc_id"), sizes + 1))
            if sum(len(h[0]) for h in held) >= SHARD_IDS:
                yield closed()
                held, shard = [], shard + 1
        if held:
            yield closed()

    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(width, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, _SHARD).write.parquet(path, compression="zstd"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from the files: its id, ``start`` in the whole corpus, number of ids and their CRC-32."""
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["n_ids"], row["planes"], row["zeros"]).decode().astype("<u4")
                starts = [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(starts), pa.int32()),
                    "shard": pa.array([row["shard"]] * len(starts), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "at": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array([b - a for a, b in zip(starts, row["ends"])], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, row["ends"])], pa.int64())})

    shards = spark.read.parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_before"))
    rows = shards.mapInArrow(facts, "part int, shard int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
