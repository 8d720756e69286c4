"""Streams fed in several arrivals, each a restart from the checkpoint,
return what their batch form returns over the same (time-ordered) rows."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from commitscope.jobs import find_job
from tests.compare import spark_rows
from tests.conftest import data_root

NAMES = ["daily_commits", "sliding_commit_sizes", "daily_repo_summary", "commit_geo_join",
         "weekly_changes_by_continent", "running_extension_counts", "running_status_changes",
         "added_then_removed", "developer_sessions", "stream_commit_geo"]


@pytest.mark.parametrize("name", NAMES)
def test_stream_in_arrivals_equals_batch(spark, name):
    root = data_root("sf0.01")
    streamed = spark_rows(find_job(name)(spark, root, slices=3))
    batch = spark_rows(find_job(f"{name}_batch")(spark, root))
    assert sorted(streamed, key=repr) == sorted(batch, key=repr)


def test_session_setting_restored_after_a_stream_starts(spark, tmp_path):
    from commitscope.streaming import queries as sq
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        src = tmp_path / "src"
        spark.createDataFrame([("a", None, "Asia")], "sha string, created_at timestamp, continent string") \
            .write.parquet(str(src / "part"))
        q = sq.start_file_sink(sq.geo_stream(spark, f"{src}/*/*.parquet"), str(tmp_path / "sink"),
                               str(tmp_path / "ckpt"), available_now=True, state_partitions=3)
        q.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        assert spark.read.parquet(str(tmp_path / "sink")).count() == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_replay_keeps_state_in_as_many_partitions_as_the_session_shuffles(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        sink = find_job("stream_commit_geo")(spark, data_root("sf0.001")).inputFiles()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = Path(urlparse(sink).path).parents[1] / "checkpoint/state/0"
    assert {p.name for p in state.iterdir() if p.name.isdigit()} == {"0", "1", "2"}
