"""Report and approximate-aggregate jobs over the commit history."""

from __future__ import annotations

from commitscope.operators import reports as ops
from commitscope.sources.tables import read_table


def developer_profiles(spark, root):
    return ops.developer_profiles(read_table(spark, root, "repo_commits"))


def repo_activity_report(spark, root):
    return ops.repo_activity_report(read_table(spark, root, "repo_commits"))


def approx_committers_per_repo(spark, root):
    return ops.approx_committers_per_repo(read_table(spark, root, "repo_commits"))


def approx_change_quantiles(spark, root):
    return ops.approx_change_quantiles(read_table(spark, root, "repo_commits"))
