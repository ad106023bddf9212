"""Round trips of archives, token files and pieces, and vector links against brute force."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pingroute.llm import pieces, token_files, vectors, warc

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [None, "", "Hello  wörld's 42!\n", "  spaces   and\ttabs ", "日本語 😀 ▁", "x" * 3000, "Again again AGAIN " * 300]


def test_archive_returns_every_record(spark, scratch):
    long = "<html>" + "é" * 600
    pages = spark.createDataFrame([(1, "http://a/\r\nWARC-Type: x", long), (2, "http://b/", long), (3, None, "short"),
                                   (4, "http://c/", "short"), (5, "http://d/", None)], "id bigint, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive", "id", "url", "html")
    rows = {r.record_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        "1": ("revisit", "2"), **{k: ("response", None) for k in "2345"}}
    assert all(r.verified and hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in rows.values())
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3


def test_token_files_hold_the_tokenizers_ids(spark, scratch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    token_files.write_tokens(docs, f"{scratch}/tokens", path, end_id=1)
    sizes = [len(e.ids) + 1 for e in Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS],
                                                                            add_special_tokens=False)]
    rows = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect())
    assert [r.n_tokens for r in rows] == sizes
    assert [r.start for r in rows] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_new_words_are_tokenized_together():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, known, texts = Tokenizer.from_file(path), token_files.KnownWords(path), []

    class Counted:
        def encode_batch_fast(self, some, **options):
            texts.extend(some)
            return library.encode_batch_fast(some, **options)

    known._tokenizer = Counted()
    words = [f"wörd{i}'s" for i in range(1000)]
    marked = ["a\x1fb", "\x1f", "\x1f\x1f", "<|endoftext|>", "\u0301x"]  # made up to look like the text between words
    for some in (words, marked + words[:3]):
        number, ids, sizes = known.look_up(some)
        ends = np.cumsum(sizes)
        assert [ids[ends[n] - sizes[n]:ends[n]].tolist() for n in number] == [
            e.ids for e in library.encode_batch(some, add_special_tokens=False)]
        assert len(texts) < 20


def test_pieces_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Transducer(path)
    draw = random.Random(1)
    texts = [t or "" for t in TEXTS] + [" " * n + "word" for n in range(40)] + [
        "".join(draw.choice("abcdet hin ou \n_=+09éßж中") for _ in range(40)) for _ in range(500)]
    found, decoded = model.encode(pa.array(texts))
    assert found.to_pylist() == [library.encode(text) for text in texts]
    assert decoded.to_pylist() == [text.replace("▁", " ") for text in texts]
    assert [c.to_pylist() for c in model.encode(pa.array([None, ""], pa.string()))] == [[[], []], ["", ""]]
    assert [len(c) for c in model.encode(pa.array([], pa.string()))] == [0, 0]


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((40, 16))
    all_rows = np.concatenate([base, base + 0.1 * draw.standard_normal(base.shape), base[:5]])
    rows = [(i, 0 if i % 2 else 1, v.tolist()) for i, v in enumerate(all_rows)]
    odd = [(900, 0, None), (901, 0, [0.0] * 16), (902, None, rows[0][2]), (903, 0, [float("nan")] * 16)]
    found = {r.vec_id: r.n_links for r in vectors.link_near(spark.createDataFrame(
        rows + odd, "vec_id bigint, label int, embedding array<double>")).collect()}
    unit = all_rows / np.linalg.norm(all_rows, axis=1, keepdims=True)
    same = np.arange(len(rows))[:, None] % 2 == np.arange(len(rows))[None, :] % 2
    links = ((unit @ unit.T >= 0.98) & same).sum(axis=1) - 1
    assert found == {i: n for i, n in enumerate(links.tolist())} | {i: 0 for i, *_ in odd}
