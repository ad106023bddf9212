"""The corpus operators applied to whole tables: functions of (spark, base_dir) returning one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingroute.llm import credentials, jaccard, main_text, mixing, personal_data, pieces, quality, ranked_search, repeats
from pingroute.llm import token_files, vectors, warc
from pingroute.llm.text import word_count
from pingroute.session import fresh_dir
from pingroute.sources.tables import read_table


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages and reads the records back: digest, length, and response or revisit."""
    root = fresh_dir(spark, "archive")
    warc.write_archive(read_table(spark, base_dir, "pages"), root, "page_id", "url", "html")
    return warc.read_archive(spark, root).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "verified")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that belong to a passage of 20 words seen earlier, and a digest of the others."""
    found = repeats.drop_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenises all documents into files and reads them back: place, length and checksum of each document's ids."""
    path = fresh_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=1)
    return token_files.read_tokens(spark, path)


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed formats, and all spans."""
    found = F.col("found")
    docs = read_table(spark, base_dir, "documents").select("doc_id", credentials.secrets(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", *[_count(found, k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        _digest(credentials.list_spans(F.filter(found, lambda s: s["kind"] != "entropy"))).alias("base_sha256"),
        credentials.list_spans(found).alias("spans"))


def text_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subword pieces of every document, and the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(read_table(spark, base_dir, "documents"), model)


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return vectors.link_near(read_table(spark, base_dir, "embeddings"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return jaccard.join_similar(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words each document gives to a mix of all sources at their target weights."""
    docs = read_table(spark, base_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.plan_mix(sized).select("doc_id", "size", "source_size", "target",
                                         (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def personal_data_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed formats, and all spans."""
    found = F.col("found")
    docs = personal_data.find(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", *[_count(found, k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        _digest(personal_data.list_spans(F.filter(found, lambda s: s["kind"] != "learned"))).alias("base_sha256"),
        personal_data.list_spans(found).alias("spans"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    q = quality.measure(read_table(spark, base_dir, "documents")).select("doc_id", "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return q.select("doc_id", "quality.*", quality.verdict().alias("_passed")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("_passed")).alias("kept"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = main_text.extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def item_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item, to find benchmark text in the corpus."""
    return ranked_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
