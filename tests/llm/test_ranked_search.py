"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

from pingroute.llm import ranked_search

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERMS.findall((text or "").translate(LOWER))


def _scores(docs, items, count):
    counted = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    for item, text in items:
        sums = []
        for doc, terms in counted:
            size = 100 - 50 + (50 * sum(terms.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 20 * size)) for t in set(_terms(text)) if t in terms)
            if score > 0:
                sums.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(sums)[:count], 1))


def test_best_documents_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "_SHARD_DOCS", 50)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "ÉA", "x-Y", "..", "ünï", "42"]
    docs = [(i, " ".join(draw.choices(words, weights=range(67, 0, -1), k=draw.randint(0, 40)))) for i in range(400)]
    docs += [(400 + i, docs[i][1]) for i in range(60)] + [(900, None), (901, ""), (902, "only only " * 4000)]
    items = [(i, " ".join(draw.choices(words, k=6))) for i in range(30)] + [(77, None), (78, "unseen"), (79, "w0 " * 9)]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                 spark.createDataFrame(items, "item_id int, text string"), 10).collect()
    assert sorted(map(tuple, found)) == sorted(_scores(docs, items, 10))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.where("false"), items).collect() == []
    assert ranked_search.search(docs, items.where("false")).collect() == []


def test_long_texts_of_one_batch_go_to_several_shards(spark):
    long = "word other " * (ranked_search._SHARD_TERMS // 2)
    docs = spark.createDataFrame([(i, long) for i in range(3)], "doc_id long, text string").coalesce(1)
    index, n_docs = ranked_search.build_index(docs)
    assert (index.count(), n_docs) == (3, 3)
