"""The corpus queries against plain Python over whole tables with nulls, repeated rows and repeated ids."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from pingroute.llm import queries
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(name):
    return pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def documents():
    return table("documents")


def result(spark, query, *columns):
    return query(spark, data_dir("odd")).select(*columns).collect()


def same(found, expected):
    found, expected = Counter(map(tuple, found)), Counter(expected)
    assert found == expected, (list((found - expected).items())[:3], list((expected - found).items())[:3])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def low(value):
    return (value is not None, value or 0)


def smallest_reachable(ids, links):
    """For each id the smallest one that the pairs connect it with."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def test_page_archive(spark):
    pages = [(p["page_id"], (p["html"] or "").encode()) for p in table("pages")]
    largest = {}
    for page, html in pages:
        if page is not None:
            largest[html] = max(page, largest.get(html, page))

    def record(page, html):
        revisit = len(html) >= 1000 and largest.get(html, page) != page
        return (page, len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response",
                largest[html] if revisit else None)
    same(result(spark, queries.page_archive, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
         [record(*p) for p in pages])


def test_repeated_passages(spark, documents):
    texts, first = [(d["doc_id"], WORD.findall(d["text"] or "")) for d in documents], {}
    for doc, words in texts:
        for at in range(len(words) - 19):
            run = hash(tuple(words[at:at + 20]))
            first[run] = min(first.get(run, (low(doc), at)), (low(doc), at))
    expected = []
    for doc, words in texts:
        gone = bytearray(len(words))
        for at in range(len(words) - 19):
            if first[hash(tuple(words[at:at + 20]))] < (low(doc), at):
                gone[at:at + 20] = b"\1" * 20
        expected.append((doc, len(words), sum(gone), sha256(" ".join(w for w, g in zip(words, gone) if not g))))
    same(result(spark, queries.repeated_passages, "doc_id", "n_words", "n_removed", "kept_sha256"), expected)


def test_token_archive(spark, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = tokenizer.encode_batch([d["text"] or "" for d in documents], add_special_tokens=False)
    ids = [np.array([*e.ids, 1], "<u4") for e in encoded]
    rows = sorted(result(spark, queries.token_archive, "start", "doc_id", "n_tokens", "ids_crc32"))
    same([r[1:] for r in rows], [(d["doc_id"], len(i), zlib.crc32(i.tobytes())) for d, i in zip(documents, ids)])
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows]).tolist()[:-1]]
    assert [low(r.doc_id) for r in rows] == sorted(low(r.doc_id) for r in rows)


def spans_of(text, formats):
    """kind -> [(start, end)] of the matches that pass the format's test."""
    return {kind: [m.span() for m in re.finditer(pattern, text, re.ASCII) if ok(m)]
            for kind, (pattern, ok) in formats.items()}


def test_secret_scan(spark, documents):
    formats = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   lambda m: len(m[2]) >= 8),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    expected = []
    for doc in documents:
        found = spans_of(doc["text"] or "", formats)
        listed = sorted((start, i, f"{kind}:{start}:{end}") for i, kind in enumerate(formats) for start, end in found[kind])
        expected.append((doc["doc_id"], *[len(found[k]) for k in formats], sha256(",".join(s for _, _, s in listed))))
    same(result(spark, queries.secret_scan, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"), expected)


def test_personal_data_scan(spark, documents):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0
    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    expected = []
    for doc in documents:
        found = spans_of(doc["text"] or "", formats)
        listed = [f"{kind}:{start}:{end}" for kind in formats for start, end in found[kind]]
        expected.append((doc["doc_id"], *[len(found[k]) for k in formats], sha256(",".join(listed))))
    same(result(spark, queries.personal_data_scan, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"), expected)


def test_near_vectors(spark):
    rows = table("embeddings")

    def unit(values):
        v = np.array([np.nan if x is None else x for x in values or [0]], float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None
    groups = defaultdict(dict)
    for r in rows:
        if r["vec_id"] is not None and r["label"] is not None and (v := unit(r["embedding"])) is not None:
            groups[r["label"], len(v)][r["vec_id"]] = v
    links = set()
    for vectors in groups.values():
        ids, matrix = list(vectors), np.array(list(vectors.values()))
        links |= {(ids[a], ids[b]) for a, b in np.argwhere(matrix @ matrix.T >= 0.98) if ids[a] != ids[b]}
    ids = {r["vec_id"] for r in rows} - {None}
    component, count = smallest_reachable(ids, links), Counter(a for a, _ in links)
    found = [r for r in result(spark, queries.near_vectors, "vec_id", "n_links", "component_id", "kept") if r[0] is not None]
    same(found, [(i, count[i], component[i], component[i] == i) for i in (r["vec_id"] for r in rows) if i is not None])


def test_source_mix(spark, documents):
    sizes, largest = Counter(), Counter()
    for doc in documents:
        n = len(WORD.findall(doc["text"] or ""))
        sizes[doc["source"]] += n
        largest[doc["source"]] = max(largest[doc["source"]], n)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        share = rest / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s in weights if s not in capped and share * weights[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    target = {s: 3 * sizes[s] if s in capped else share * weights[s] for s in weights}
    rows, taken = result(spark, queries.source_mix, "doc_id", "source", "size", "source_size", "target", "taken"), Counter()
    same([r[:4] for r in rows], [(d["doc_id"], d["source"], len(WORD.findall(d["text"] or "")), sizes[d["source"]])
                                 for d in documents])
    for r in rows:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= max(largest.values()) for s in sizes)


def test_similar_documents(spark, documents):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for doc in documents:
        words = WORD.findall((doc["text"] or "").translate(upper))
        grams = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
        sets.append((doc["doc_id"], frozenset(map(hash, grams))))
    distinct = defaultdict(set)
    for doc, grams in sets:
        if grams and doc is not None:
            distinct[grams].add(doc)
    hubs = sorted(((len(g), g, min(docs)) for g, docs in distinct.items()), key=lambda h: (h[0], h[2]))
    links = [(min(docs), d) for docs in distinct.values() for d in docs]
    for i, (n, a, doc) in enumerate(hubs):
        for m, b, other in hubs[i + 1:]:
            if 100 * n < 85 * m:
                break
            both = len(a & b)
            if 100 * both >= 85 * (n + m - both):
                links.append((doc, other))
    component = smallest_reachable({d for d, _ in sets} - {None}, links)
    found = [r for r in result(spark, queries.similar_documents, "doc_id", "n_shingles", "component_id") if r[0] is not None]
    same(found, [(d, len(g), component[d]) for d, g in sets if d is not None])


def test_quality_rules(spark, documents):
    expected = []
    for doc in documents:
        text = doc["text"] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        repeated = len({i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)})
        expected.append((doc["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), repeated, len(words) < 50 or 100 * repeated > 50 * len(words)))
    rows = result(spark, queries.quality_rules, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                  "n_repeat_words", "base_failed", "kept")
    same([r[:7] for r in rows], expected)
    assert not any(r.base_failed and r.kept for r in rows) and any(r.kept for r in rows)
