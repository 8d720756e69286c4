"""Jobs over parent links and the developer-repository graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitscope.operators import collaboration
from commitscope.operators import lineage as ops
from commitscope.session import job_folder
from commitscope.sources.tables import read_table


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_commits")


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write `df` as a Parquet table in a new folder under the checkpoint
    root and return the table read back."""
    path = job_folder(spark, job)
    df.write.mode("error").parquet(f"{path}/table")
    return spark.read.parquet(f"{path}/table")


def branch_points(spark, root):
    return ops.branch_points(_commits(spark, root))


def fork_points(spark, root):
    return ops.fork_points(_commits(spark, root))


def graph_vertices(spark, root):
    """Vertex table of the developer-repository graph, written and read back."""
    return _written(spark, ops.graph_vertices(_commits(spark, root)), "graph_vertices")


def graph_edges(spark, root):
    """Edge table of the developer-repository graph, written and read back."""
    return _written(spark, ops.graph_edges(_commits(spark, root)), "graph_edges")


def dev_repo_components(spark, root):
    return ops.dev_repo_components(_commits(spark, root))


def commit_ancestry_depth(spark, root):
    return ops.commit_ancestry_depth(_commits(spark, root))


def repo_fork_families(spark, root):
    return ops.repo_fork_families(_commits(spark, root))


def developer_identities(spark, root):
    return collaboration.developer_identities(_commits(spark, root))


def repo_bus_factor(spark, root):
    return collaboration.repo_bus_factor(_commits(spark, root))


def co_changed_files(spark, root):
    return collaboration.co_changed_files(_commits(spark, root))


def dev_repo_pagerank(spark, root):
    return collaboration.dev_repo_pagerank(_commits(spark, root))
