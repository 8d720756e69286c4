"""Jobs over the stored commit history (`repo_commits`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commitscope.functions.columns import full_repo
from commitscope.operators import commits as ops
from commitscope.sources.tables import read_table

HOT_REPO = "nimbus-works/lattice"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_commits")


def _names_in_repo(raw: DataFrame, field: str, repo: str = HOT_REPO) -> DataFrame:
    """Distinct names of one full repository's commits, as a one-column table."""
    return raw.where(full_repo("url") == repo).select(F.col(field).alias("name")) \
        .where(F.col("name").isNotNull()).distinct()


def conform_commits(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """Typed flat commits.  After the first action a given `observation`
    holds the number of `rows` and of `malformed_urls`."""
    return ops.conform_commits(_commits(spark, root), observation)


def commit_count(spark, root):
    return ops.commit_count(_commits(spark, root))


def commit_shas(spark, root):
    return ops.commit_shas(_commits(spark, root))


def commits_with_additions(spark, root):
    return ops.commits_with_additions(_commits(spark, root))


def file_changes(spark, root):
    return ops.file_changes(_commits(spark, root))


def files_with_deletions(spark, root):
    return ops.files_with_deletions(_commits(spark, root))


def commits_by_committers(spark, root):
    """Commits of every committer of the busiest repository, in any repository."""
    raw = _commits(spark, root)
    return ops.commits_by_committers(raw, _names_in_repo(raw, "commit.committer.name"))


def commit_age(spark, root):
    return ops.commit_age(_commits(spark, root))


def commit_time_diff(spark, root):
    return ops.commit_time_diff(_commits(spark, root))


def sample_commits(spark, root):
    return ops.sample_commits(_commits(spark, root))


def extension_counts(spark, root):
    return ops.extension_counts(_commits(spark, root))


def author_stats(spark, root):
    """Stats of every author of the busiest repository, over all repositories."""
    raw = _commits(spark, root)
    return ops.author_stats(raw, _names_in_repo(raw, "commit.author.name"))


def revert_streaks(spark, root):
    return ops.revert_streaks(_commits(spark, root))


def repo_contributors(spark, root):
    return ops.repo_contributors(_commits(spark, root))


def latest_files(spark, root):
    return ops.latest_files(_commits(spark, root))


def file_history(spark, root):
    return ops.file_history(_commits(spark, root))


def committer_repo_stats(spark, root):
    return ops.committer_repo_stats(_commits(spark, root))


def weekly_commits(spark, root):
    return ops.weekly_commits(_commits(spark, root))


def weekday_commits(spark, root):
    return ops.weekday_commits(_commits(spark, root))


def repo_commits_in_year(spark, root):
    return ops.repo_commits_in_year(_commits(spark, root))


def describe_column(spark, root):
    return ops.describe_column(_commits(spark, root))


def average_additions(spark, root):
    return ops.average_additions(_commits(spark, root))


def peak_hour(spark, root):
    return ops.peak_hour(_commits(spark, root))


def top_author(spark, root):
    return ops.top_author(_commits(spark, root))


def top_file_formats(spark, root):
    return ops.top_file_formats(_commits(spark, root))


def busiest_day_part(spark, root):
    return ops.busiest_day_part(_commits(spark, root))


def exclusive_roles(spark, root):
    return ops.exclusive_roles(_commits(spark, root))


def author_ranking(spark, root):
    return ops.author_ranking(_commits(spark, root))


def commit_gaps(spark, root):
    return ops.commit_gaps(_commits(spark, root))


def commit_heatmap(spark, root):
    return ops.commit_heatmap(_commits(spark, root))


def stale_repositories(spark, root):
    return ops.stale_repositories(_commits(spark, root))
