"""Streaming sources, queries and sinks for live deployments.

Sources read a landing folder with a fixed schema (no inference).  Each
query function takes streaming DataFrames and returns the streaming result;
`start_file_sink` starts it into an exactly-once Parquet sink with its
checkpoint.  The batch jobs in `commitscope.jobs.streams` run these same
functions over stored tables replayed as arriving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitscope.operators import windows as win
from commitscope.operators.sessions import DEVELOPER_GAP, committer_rows, developer_session_windows
from commitscope.schemas import COMMIT, FEED, GEO
from commitscope.sources.tables import with_stored_order
from commitscope.streaming import stateful

DELAY = "30 days"


def commit_stream(spark: SparkSession, path: str, fmt: str = "parquet", schema=COMMIT,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Commits arriving as files (`parquet`, or `json` lines that must parse:
    mode FAILFAST stops the stream on a malformed line)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").option("timeZone", "UTC").json(path)
    return reader.format(fmt).load(path)


def geo_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Geo events arriving as files, with the options of `commit_stream`."""
    return commit_stream(spark, path, fmt, GEO, max_files_per_trigger)


def feed_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(FEED).parquet(path)


def with_event_time(df: DataFrame, column: str, delay: str = DELAY) -> DataFrame:
    """Declare `column` the event time, allowing rows up to `delay` behind the
    newest row seen; later rows may be dropped by stateful operators."""
    return df.withWatermark(column, delay)


def daily_commits(commits: DataFrame, delay: str = DELAY) -> DataFrame:
    return win.daily_commits(with_event_time(win.commit_rows(commits), "committed_at", delay))


def sliding_commit_sizes(commits: DataFrame, delay: str = DELAY) -> DataFrame:
    return win.sliding_commit_sizes(with_event_time(win.commit_rows(commits), "committed_at", delay))


def daily_repo_summary(commits: DataFrame, delay: str = DELAY, min_commits: int = 20,
                       max_committers: int = 2) -> DataFrame:
    rows = with_event_time(win.commit_rows(commits), "committed_at", delay)
    return win.daily_repo_summary(rows, min_commits, max_committers)


def commit_geo_join(commits: DataFrame, geo: DataFrame, delay: str = DELAY) -> DataFrame:
    c = with_event_time(win.commit_side(commits), "committed_at", delay)
    return win.interval_join(c, with_event_time(geo, "created_at", delay))


def weekly_changes_by_continent(commits: DataFrame, geo: DataFrame, delay: str = DELAY) -> DataFrame:
    c = with_event_time(win.commit_side(win.java_changes(commits)), "committed_at", delay)
    return win.weekly_changes_by_continent(win.interval_join(c, with_event_time(geo, "created_at", delay)))


def _in_order(commits: DataFrame) -> DataFrame:
    """Commits with their place in the files they arrive in."""
    return commits if "_stored" in commits.columns else with_stored_order(commits, "_stored")


def start_running_extension_counts(commits: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per `.java` or `.scala` file its extension and running `count`, written to `path`/rows."""
    files = win.suffix_files(_in_order(commits), win.JAVA_SCALA)
    return stateful.start_running_totals(files, path, checkpoint, ["extension"], "count", available_now=available_now)


def start_running_status_changes(commits: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per `.js` or `.py` file its extension, status, `seq` and running `changes`, written to `path`/rows."""
    files = win.suffix_files(_in_order(commits), win.JS_PY).withColumn("status", F.coalesce("status", F.lit("unknown")))
    return stateful.start_running_totals(files, path, checkpoint, ["extension", "status"], "seq", ("changes",), available_now)


def added_then_removed(commits: DataFrame, delay: str = DELAY) -> DataFrame:
    return stateful.added_then_removed(win.file_events(_in_order(commits)), delay)


def developer_sessions(commits: DataFrame, delay: str = DELAY, gap: str = DEVELOPER_GAP) -> DataFrame:
    return developer_session_windows(with_event_time(committer_rows(commits), "ts", delay), gap)


def distinct_geo_events(geo: DataFrame, delay: str = DELAY) -> DataFrame:
    """Exact repeats dropped; the state is bounded by the watermark."""
    g = with_event_time(geo.select("sha", "created_at", "continent"), "created_at", delay)
    return g.dropDuplicates(["sha", "created_at", "continent"])


def start_file_sink(result: DataFrame, path: str, checkpoint: str, mode: str = "append",
                    available_now: bool = False, processing_time: str | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Start `result` into an exactly-once Parquet sink at `path`.

    `state_partitions` sets the shuffle partitions the query starts with, by
    default the session's; it only matters on the first start of a checkpoint."""
    w = result.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode(mode)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if state_partitions is None:
        return w.start()
    spark = result.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


__all__ = ["commit_stream", "geo_stream", "feed_stream", "with_event_time", "daily_commits",
           "sliding_commit_sizes", "daily_repo_summary", "commit_geo_join", "weekly_changes_by_continent",
           "start_running_extension_counts", "start_running_status_changes", "added_then_removed", "developer_sessions",
           "distinct_geo_events", "start_file_sink"]
