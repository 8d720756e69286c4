"""Plans of batch jobs: no Cartesian products, no Python evaluation, and
scans that read only the nested fields a query needs."""

import tempfile

import pytest

from commitscope.jobs import find_job
from commitscope.plans import has_cartesian_product, pushed_filters, python_operators, scan_read_schemas
from commitscope.schemas import COMMIT, GEO
from commitscope.streaming import queries as sq
from tests.conftest import data_root

BATCH = ["extension_counts", "file_changes", "latest_files", "fork_points", "branch_points", "graph_edges",
         "weekly_commits", "peak_hour", "author_ranking", "commit_gaps", "seq_first_n", "seq_flatten",
         "hourly_request_stats", "split_sentences", "developer_profiles", "repo_activity_report",
         "approx_committers_per_repo", "daily_repo_summary_batch", "commit_geo_join_batch",
         "added_then_removed_batch", "running_status_changes_batch"]



@pytest.mark.parametrize("name", BATCH)
def test_no_cartesian_product_or_python(spark, name):
    df = find_job(name)(spark, data_root("sf0.001"))
    assert not has_cartesian_product(df)
    assert python_operators(df) == []


def test_file_queries_do_not_read_patches(spark):
    for name in ("file_changes", "extension_counts", "latest_files", "added_then_removed_batch"):
        for schema in scan_read_schemas(find_job(name)(spark, data_root("sf0.001"))):
            assert "patch" not in schema, name


def test_year_filter_reaches_the_scan(spark):
    df = find_job("repo_commits_in_year")(spark, data_root("sf0.001"))
    assert any("commit.committer.date" in f for f in pushed_filters(df))


@pytest.mark.parametrize("name", ["daily_commits", "sliding_commit_sizes", "daily_repo_summary",
                                  "commit_geo_join", "weekly_changes_by_continent", "added_then_removed",
                                  "distinct_geo_events"])
def test_stream_queries_bound_their_state_by_watermarks(spark, name):
    folder = tempfile.mkdtemp(prefix="plan-stream-")
    commits = spark.readStream.schema(COMMIT).parquet(folder)
    geo = spark.readStream.schema(GEO).parquet(folder)
    fn = getattr(sq, name)
    if name in ("commit_geo_join", "weekly_changes_by_continent"):
        df = fn(commits, geo)
    elif name == "distinct_geo_events":
        df = fn(geo)
    else:
        df = fn(commits)
    assert df.isStreaming
    assert "EventTimeWatermark" in df._jdf.queryExecution().analyzed().toString()
