"""Far dates, very long numbers, malformed feed lines and white space.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from commitscope.jobs import find_job
from commitscope.operators import commits, logs, sequences
from commitscope.operators.lineage import connected_labels
from commitscope.schemas import COMMIT, GEO
from commitscope.sources import access_log, feed
from tests.compare import spark_rows
from tests.test_edge_cases import commit

FAR = [dt.datetime(2019, 3, 6, 10, tzinfo=dt.timezone.utc), dt.datetime(2199, 6, 1, 10, tzinfo=dt.timezone.utc),
       dt.datetime(2300, 1, 1, 10, tzinfo=dt.timezone.utc)]


@pytest.mark.parametrize("name", ["daily_commits", "sliding_commit_sizes", "weekly_changes_by_continent",
                                  "daily_repo_summary", "added_then_removed"])
def test_streams_emit_commits_of_any_date(spark, tmp_path, name):
    rows = [commit(f"{i}{k}", when=t + dt.timedelta(hours=k), files=[("A.java", s, 3)])
            for i, t in enumerate(FAR) for k, s in enumerate(["added", "removed"])]
    spark.createDataFrame(rows, COMMIT).write.parquet(str(tmp_path / "repo_commits.parquet"))
    spark.createDataFrame([(r["sha"], r["commit"]["committer"]["date"], "Asia") for r in rows], GEO) \
        .write.parquet(str(tmp_path / "commit_geo.parquet"))
    few = {"min_commits": 1} if name == "daily_repo_summary" else {}
    streamed = spark_rows(find_job(name)(spark, str(tmp_path), **few))
    assert len(streamed) >= len(FAR)
    assert sorted(streamed, key=repr) == sorted(spark_rows(find_job(f"{name}_batch")(spark, str(tmp_path), **few)), key=repr)


GOOD = {"sha": "a", "url": "u", "commit": {"committer": {"date": "2019-03-06T12:30:00Z"}}}


def dated(text):
    return json.dumps(GOOD | {"commit": {"committer": {"date": text}}})


@pytest.mark.parametrize("line, reason", [
    (json.dumps(GOOD), None), (" " + json.dumps(GOOD) + " ", None), (dated("2019-03-06T12:30:00.123+02:00"), None),
    (json.dumps(GOOD) + " xyz", "malformed json"), (json.dumps(GOOD) * 2, "malformed json"),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), "malformed json"), (json.dumps([GOOD]), "malformed json"),
    (json.dumps(GOOD).replace('"', "'"), "malformed json"), ("", "malformed json"), ("7", "malformed json"),
    (json.dumps(GOOD | {"sha": 123}), "missing sha"), (json.dumps(GOOD | {"sha": {"x": 1}}), "missing sha"),
    (json.dumps(GOOD | {"sha": ""}), "missing sha"), (json.dumps(GOOD | {"url": 5}), "missing url"),
    (json.dumps(GOOD | {"url": None}), "missing url"), (dated("2019"), "unparsable commit date"),
    (dated("2019-03-06"), "unparsable commit date"), (dated("2019-03-06T12:30:00"), "unparsable commit date"),
    (dated("12:30:00"), "unparsable commit date"), (dated("2019-02-31T12:30:00Z"), "unparsable commit date")])
def test_feed_lines_are_valid_or_quarantined_with_a_reason(spark, line, reason):
    parsed = feed.parse_feed(spark.createDataFrame([(1, "f", line)], "seq_no bigint, file_name string, line string"))
    assert [r.reason for r in feed.quarantine(parsed).collect()] == ([reason] if reason else [])
    assert feed.valid_commits(parsed).count() == (0 if reason else 1)


def log(spark, *sizes):
    lines = [("f", i, f'c{i} - - [06/Mar/2019:12:30:00 +0000] "POST /{i} HTTP/1.1" 200 {s}') for i, s in enumerate(sizes)]
    return spark.createDataFrame(lines, "log_file string, line_no bigint, line string")


def test_response_sizes_of_any_length(spark):
    df = log(spark, "9", "1234567890123456789", "0" * 30 + "8", "7" * 40, "-")
    got = [r["bytes"] for r in access_log.parse_access_log(df).orderBy("line_no").collect()]
    assert got == [9, 1234567890123456789, 8, None, None]
    assert logs.largest_response(df).first().client == "c3"


def test_csv_keeps_leading_and_trailing_white_space(spark, tmp_path):
    df = spark.createDataFrame([("f", 1, '\tclient - - [t z] "GET /p\t HTTP/1.1" 200 5')],
                               "log_file string, line_no bigint, line string")
    access_log.write_access_log_csv(df, str(tmp_path / "csv"))
    row = access_log.read_access_log_csv(spark, str(tmp_path / "csv")).first()
    assert (row.client, row.path) == ("\tclient", "/p\t")


def test_malformed_urls_can_be_read(spark):
    seen = Observation()
    commits.conform_commits(spark.createDataFrame([commit("a"), commit("b", url="nowhere")], COMMIT), seen).collect()
    assert seen.get == {"rows": 2, "malformed_urls": 1}


def test_labels_that_have_not_settled_are_an_error(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.label for r in connected_labels(chain).collect()} == {0}
    with pytest.raises(RuntimeError, match="still change"):
        connected_labels(chain, max_rounds=1)


def test_first_rows_of_a_list_are_cut_before_the_shuffle(spark):
    seq = spark.range(100).select((F.col("id") % 2).alias("list_id"), F.col("id").alias("pos"), F.col("id").alias("value"))
    plan = sequences.seq_first_n(seq, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert [r.value for r in sequences.seq_first_n(seq, 3).orderBy("value").collect()] == list(range(6))
