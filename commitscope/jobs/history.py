"""Jobs over repository history: cohorts, file versions, patch lines and diverged forks."""

from __future__ import annotations

from commitscope.operators import history as ops
from commitscope.sources.tables import read_table


def contributor_retention(spark, root):
    return ops.contributor_retention(read_table(spark, root, "repo_commits"))


def file_versions(spark, root):
    return ops.file_versions(read_table(spark, root, "repo_commits"))


def patch_lines(spark, root):
    return ops.patch_lines(read_table(spark, root, "repo_commits"))


def fork_divergence(spark, root):
    return ops.fork_divergence(read_table(spark, root, "repo_commits"))
