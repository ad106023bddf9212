"""Runs of repeated words against a search over all periods."""

import random

import pytest

from pingroute.llm import periodic


def _runs(words):
    """All runs as (start, length, period), by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("tile", [1 << 15, 64])
def test_runs_equal_a_search_over_all_periods(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic, "_TILE", tile)
    draw, texts = random.Random(tile), ["", None, "a", "a " * 6, "a " * 5000, "a b a b a"]
    for _ in range(400):
        words = []
        for _ in range(draw.randint(1, 8)):
            letters = "abcdefghijklmnopqrstuvwxyz"[:draw.choice([2, 3, 26])]
            part = draw.choices(letters, k=draw.randint(1, draw.choice([3, 10, 40])))
            words += part * draw.randint(1, 12)
        texts.append(draw.choice([" ", "\n ", "\t"]).join(words))
    rows = [(i % 300, text, "kept") for i, text in enumerate(texts)] + [(0, "b c " * 9, "x"), (None, "a b " * 9, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = sorted((r.doc_id or -1, r.text or "", [tuple(x) for x in r.runs], r.collapsed)
                   for r in periodic.collapse_runs(docs).collect())
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = _runs(words[:600]) if text != "a " * 5000 else [(0, 5000, 1)]
        if len(words) <= 600 or text == "a " * 5000:
            expected.append((doc_id or -1, text or "", runs, _collapsed(words, runs)))
    kept = {(e[0], e[1]) for e in expected}
    assert [f for f in found if (f[0], f[1]) in kept] == sorted(expected)
    assert len(found) == len(rows)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x y " + "a b " * 4 + "q " + "c d " * 4), (2, "one"), (3, None)],
                                 "doc_id bigint, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in periodic.run_report(docs).collect()}
    assert rows == {1: (2, 2, 8, 2, 4000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
