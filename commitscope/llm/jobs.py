"""Jobs on stored corpus tables: each takes a session and the tables' folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.llm import (
    byte_bpe, circulant_minhash, filter_audit, language_id, metric_tree, mixing, pii, quality_classifier, quality_rules,
    shingle_join, spelling, toxicity, warc,
)
from commitscope.llm.common import fold
from commitscope.session import job_folder
from commitscope.sources.tables import read_table


def vocabulary_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside the held-out fold."""
    docs = _texts(spark, root)
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    return byte_bpe.digests(_texts(spark, root), vocabulary_path())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out fold."""
    docs = _texts(spark, root)
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, root, "labels").where(~held_out)
    model = quality_classifier.train(docs, labels)
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from documents outside the held-out fold."""
    held_out = fold("doc_id", 4) == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(_texts(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as a WARC archive in the shared folder and list its records as read back."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    archive = job_folder(spark, "warc")
    warc.write(pages, archive, "page_id", "url", "html")
    return warc.read(spark, archive).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", metric_tree.quantise("embedding").alias("v"))
    return metric_tree.top_k(vectors, "vec_id", "v", F.col("vec_id") % 50 == 0, k=5)


def private_texts(spark: SparkSession, root: str, key: str = "corpus surrogates") -> DataFrame:
    """All documents with personal data and secrets replaced; set a secret key of your own for real data."""
    return pii.replace_entities(read_table(spark, root, "documents"), key)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingles of every document and its class of near duplicates."""
    return shingle_join.near_duplicates(_texts(spark, root))


def mixture_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document comes in a mixture that lifts the corpus's small languages."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return mixing.with_rates(docs, language_id.train(docs))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source at each step of each of their orders."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return filter_audit.filter_orders(filter_audit.failure_counts(docs, read_table(spark, root, "labels")))


def minhash_classes(spark: SparkSession, root: str) -> DataFrame:
    """Shingles of every document, its class of near copies by MinHash, and whether it is the one to keep."""
    return circulant_minhash.near_duplicates(_texts(spark, root))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents with the more frequent spelling that each is a variant of."""
    return spelling.spelling_variants(_texts(spark, root))
