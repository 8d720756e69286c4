"""A commit store keyed by (repository, sha), merged idempotently.

Candidates carry their priority: a row of the commit table beats a feed
row, a smaller url wins within the table and a greater `seq_no` within the
feed.  Merging takes, per key, the candidate with the best priority among
the stored rows and the new ones, so applying the same input twice, or the
feed in parts, leaves the same store.  The merge is one grouped `min` over a
struct, aggregated partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import full_repo

STORE_COLUMNS = ["repo", "sha", "source", "committed_at", "author_name", "committer_name", "total", "n_files"]
_PRIORITY = ["_rank", "_url", "_neg_seq"]


def table_candidates(raw: DataFrame) -> DataFrame:
    return raw.select(
        full_repo("url").alias("repo"), "sha", F.lit("table").alias("source"),
        F.col("commit.committer.date").alias("committed_at"), F.col("commit.author.name").alias("author_name"),
        F.col("commit.committer.name").alias("committer_name"), F.col("stats.total").alias("total"),
        F.size("files").cast("bigint").alias("n_files"),
        F.lit(0).alias("_rank"), F.col("url").alias("_url"), F.lit(0).cast("bigint").alias("_neg_seq"))


def feed_candidates(valid: DataFrame) -> DataFrame:
    """From valid feed records (`commitscope.sources.feed.valid_commits`)."""
    return valid.select(
        full_repo("url").alias("repo"), "sha", F.lit("feed").alias("source"),
        F.col("commit.committer.date").alias("committed_at"), F.col("commit.author.name").alias("author_name"),
        F.col("commit.committer.name").alias("committer_name"), F.col("stats.total").alias("total"),
        F.size("files").cast("bigint").alias("n_files"),
        F.lit(1).alias("_rank"), F.lit("").alias("_url"), (-F.col("seq_no")).alias("_neg_seq"))


def merge(store: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """The new store: per (repo, sha) the best-priority row of both; rows
    without a repository are rejected."""
    rows = candidates.where(F.col("repo").isNotNull())
    if store is not None:
        rows = store.select(*rows.columns).unionByName(rows)
    payload = [c for c in rows.columns if c not in ("repo", "sha") + tuple(_PRIORITY)]
    best = rows.groupBy("repo", "sha").agg(F.min(F.struct(*_PRIORITY, *payload)).alias("b"))
    return best.select("repo", "sha", *[F.col(f"b.{c}").alias(c) for c in payload + _PRIORITY])


def rejected(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("repo").isNull())
