"""Per-developer and per-repository activity reports, and approximate
aggregates for very large histories.

Reports are assembled from per-key aggregates joined on the key, so each
input row is shuffled once per aggregate, combined map-side first.
Approximations use mergeable sketches: DataSketches HLL for distinct
counts (exact for small sets, which it keeps as a list of hashes) and the
Greenwald-Khanna summary of `percentile_approx` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import (
    commit_time, committer_name, dotted_extension, full_repo, utc_date,
)
from commitscope.operators.commits import file_changes
from commitscope.operators.lineage import fork_points



def developer_profiles(raw: DataFrame) -> DataFrame:
    """Per committer name: commits, distinct repositories, first and last
    commit, added and deleted lines, reverts and distinct active UTC days."""
    rows = raw.select(committer_name().alias("committer"), full_repo("url").alias("repo"), commit_time().alias("ts"),
                      F.coalesce(F.col("stats.additions"), F.lit(0)).alias("a"),
                      F.coalesce(F.col("stats.deletions"), F.lit(0)).alias("d"),
                      F.col("commit.message").startswith("Revert").alias("rv"),
                      utc_date(commit_time()).alias("day")).where(F.col("committer").isNotNull())
    return rows.groupBy("committer").agg(
        F.count(F.lit(1)).alias("commits"), F.countDistinct("repo").alias("repos"),
        F.min("ts").alias("first_commit"), F.max("ts").alias("last_commit"),
        F.sum("a").cast("bigint").alias("additions"), F.sum("d").cast("bigint").alias("deletions"),
        F.count(F.when(F.col("rv"), 1)).alias("reverts"), F.countDistinct("day").alias("active_days"))


def repo_activity_report(raw: DataFrame) -> DataFrame:
    """Per full repository: commits, committers, named file changes and
    their summed changes, time span, the most changed extension (ties to
    the smaller) and the number of fork links it takes part in."""
    commits = raw.select(full_repo("url").alias("repo"), committer_name().alias("c"), commit_time().alias("ts")) \
        .where(F.col("repo").isNotNull()) \
        .groupBy("repo").agg(F.count(F.lit(1)).alias("commits"), F.countDistinct("c").alias("committers"),
                             F.min("ts").alias("first_commit"), F.max("ts").alias("last_commit"))
    files = file_changes(raw, ["filename", "changes"]) \
        .where(F.col("repo").isNotNull() & F.col("filename").isNotNull())
    per_ext = files.groupBy("repo", dotted_extension("filename").alias("ext")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("changes").alias("ch"))
    per_repo = per_ext.groupBy("repo").agg(
        F.sum("n").alias("files_changed"), F.sum("ch").alias("changes"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("ext"))).alias("top"))
    links = fork_points(raw)
    link_counts = links.select(F.explode(F.array("repo_name", "child_repo_name")).alias("repo")) \
        .groupBy("repo").agg(F.count(F.lit(1)).alias("fork_links"))
    out = commits.join(per_repo, "repo", "left").join(link_counts, "repo", "left")
    return out.select("repo", "commits", "committers",
                      F.coalesce("files_changed", F.lit(0)).cast("bigint").alias("files_changed"),
                      F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
                      "first_commit", "last_commit", F.col("top.ext").alias("top_extension"),
                      F.coalesce("fork_links", F.lit(0)).cast("bigint").alias("fork_links"))


def approx_committers_per_repo(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per full repository: exact commits and an HLL estimate of distinct
    committer names (relative error about 1.04 / 2^(lg_k/2))."""
    rows = raw.select(full_repo("url").alias("repo"), committer_name().alias("c")).where(F.col("repo").isNotNull())
    return rows.groupBy("repo").agg(
        F.count(F.lit(1)).alias("commits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("c", lg_k)).cast("double").alias("committers_estimate"))


def approx_change_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per extension of named files: exact file count and approximate median
    and 95th percentile of `changes` (rank error at most files / accuracy)."""
    files = file_changes(raw, ["filename", "changes"]).where(F.col("filename").isNotNull())
    q = files.groupBy(dotted_extension("filename").alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx("changes", [0.5, 0.95], accuracy).alias("q"))
    return q.select("extension", "files", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"))
