"""Streaming jobs over stored tables replayed as arriving files.

Each job stages its inputs under a new folder of the checkpoint root, runs
its Structured Streaming query once per arrival (restarting from the same
checkpoint), writes to an exactly-once Parquet sink and returns the sink's
content.  The event-time allowance `delay` (default 30 days) is the
watermark delay of every event-time stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commitscope.operators.sessions import DEVELOPER_GAP
from commitscope.session import job_folder
from commitscope.sources.tables import read_table, table_path
from commitscope.streaming import queries as sq
from commitscope.streaming.replay import (
    commit_end_marker, geo_end_marker, marker_time, replay, run_once, stored_order,
)

DELAY = sq.DELAY
# Arrivals per replay.  One arrival of the whole table, then the end-of-input
# arrival, loses nothing however far out of time order the table is stored;
# more arrivals mimic a live stream, where rows later than `delay` behind the
# newest row already seen may be dropped.
SLICES = 1
EVENT_TIMES = {"repo_commits": "commit.committer.date", "commit_geo": "created_at"}


def _exact_glob(path: str) -> str:
    """A glob that matches exactly `path`: a file stream source takes globs,
    and a glob over a single stored file keeps its folder as the base."""
    return f"{path[:-1]}[{path[-1]}]"


def run_replayed(spark: SparkSession, job: str, tables: dict[str, str], root: str,
                 build: Callable[[dict[str, DataFrame]], DataFrame], closing: str | None = None,
                 mode: str = "append", slices: int = SLICES, state_partitions: int | None = None,
                 start_totals: Callable | None = None) -> DataFrame:
    """Run `build`'s query over `tables` (stream name to stored table name)
    as streams and return the sink read back.

    With one arrival the stored tables themselves are the stream sources, so
    nothing is copied; the end-of-input rows arrive afterwards in a second
    source folder unioned with each table, and the query is started again.
    With several arrivals each table is cut into slices of its stored order
    that are written into the source folder one after another.  `closing` is
    the query's watermark delay if windows are to be closed at the end.
    `state_partitions` is by default the session's number of shuffle partitions;
    a stream keeps it in its checkpoint for good.  `start_totals` starts a query
    of running totals, which writes its own result.
    """
    base = job_folder(spark, job)
    frames = {k: stored_order(read_table(spark, root, t)) for k, t in tables.items()}
    sink, ckpt = f"{base}/sink", f"{base}/checkpoint"
    schema = {}
    markers = None
    if closing:
        at = marker_time([frames[k].select(EVENT_TIMES[t]) for k, t in tables.items()], closing)
        makers = {"repo_commits": commit_end_marker, "commit_geo": geo_end_marker}
        markers = {k: makers[t](spark, at) for k, t in tables.items()}

    if slices <= 1:
        raw = {k: read_table(spark, root, t).schema for k, t in tables.items()}

        def sources():
            out = {}
            for k, t in tables.items():
                s = stored_order(spark.readStream.schema(raw[k]).parquet(_exact_glob(table_path(root, t))))
                if markers:
                    s = s.unionByName(spark.readStream.schema(frames[k].schema)
                                      .parquet(f"{base}/end-{k}/*.parquet"))
                out[k] = s
            return out
    else:
        folders = {k: f"{base}/source-{k}" for k in tables}

        def sources():
            return {k: spark.readStream.schema(frames[k].schema).parquet(f"{folders[k]}/*/*.parquet")
                    for k in tables}

    def start():
        out = build(sources())
        if start_totals:
            return start_totals(out, sink, ckpt, available_now=True)
        schema["out"] = out.schema
        return sq.start_file_sink(out, sink, ckpt, mode, available_now=True, state_partitions=state_partitions)

    if slices <= 1:
        if markers:
            for k in tables:
                markers[k].limit(0).write.mode("error").parquet(f"{base}/end-{k}")
        run_once(start)
        if markers:
            for k, m in markers.items():
                m.select(*frames[k].columns).write.mode("append").parquet(f"{base}/end-{k}")
        run_once(start)
    else:
        replay({k: (frames[k], folders[k]) for k in tables}, start, slices=slices, markers=markers)
    if start_totals:
        return spark.read.parquet(f"{sink}/rows").drop("batch")
    return spark.read.schema(schema["out"]).parquet(sink)


def daily_commits(spark, root, delay: str = DELAY, slices: int = SLICES):
    """Commits per UTC day, each day emitted once when the watermark closes it."""
    def build(s):
        return sq.daily_commits(s["commits"], delay)
    return run_replayed(spark, "daily_commits", {"commits": "repo_commits"}, root, build, delay,
                       slices=slices)


def sliding_commit_sizes(spark, root, delay: str = DELAY, slices: int = SLICES):
    """Large and small commits per 48-hour window sliding by 12 hours."""
    def build(s):
        return sq.sliding_commit_sizes(s["commits"], delay)
    return run_replayed(spark, "sliding_commit_sizes", {"commits": "repo_commits"}, root, build, delay,
                       slices=slices)


def daily_repo_summary(spark, root, delay: str = DELAY, min_commits: int = 20, max_committers: int = 2,
                       slices: int = SLICES):
    """Per repository and UTC day, emitted once the day closes."""
    def build(s):
        return sq.daily_repo_summary(s["commits"], delay, min_commits, max_committers)
    return run_replayed(spark, "daily_repo_summary", {"commits": "repo_commits"}, root, build, delay,
                       slices=slices)


def commit_geo_join(spark, root, delay: str = DELAY, slices: int = SLICES):
    """Stream-stream interval join of commits and geo events; join state is
    bounded by the watermarks and the time range."""
    def build(s):
        return sq.commit_geo_join(s["commits"], s["geo"], delay)
    return run_replayed(spark, "commit_geo_join", {"commits": "repo_commits", "geo": "commit_geo"}, root,
                       build, slices=slices)


def weekly_changes_by_continent(spark, root, delay: str = DELAY, slices: int = SLICES):
    """Interval join, then 7-day windows on commit time, in one streaming query."""
    def build(s):
        return sq.weekly_changes_by_continent(s["commits"], s["geo"], delay)
    return run_replayed(spark, "weekly_changes_by_continent", {"commits": "repo_commits", "geo": "commit_geo"},
                       root, build, delay, slices=slices)


def running_extension_counts(spark, root, slices: int = SLICES):
    """Running count per extension, one row per `.java` / `.scala` file."""
    return run_replayed(spark, "running_extension_counts", {"commits": "repo_commits"}, root, lambda s: s["commits"],
                       slices=slices, start_totals=sq.start_running_extension_counts)


def running_status_changes(spark, root, slices: int = SLICES):
    """Running changes per (extension, status), one row per `.js` / `.py` file."""
    return run_replayed(spark, "running_status_changes", {"commits": "repo_commits"}, root, lambda s: s["commits"],
                       slices=slices, start_totals=sq.start_running_status_changes)


def developer_sessions(spark, root, delay: str = DELAY, gap: str = DEVELOPER_GAP, slices: int = SLICES):
    """Each committer's bursts of work, emitted once when the watermark closes them."""
    def build(s):
        return sq.developer_sessions(s["commits"], delay, gap)
    return run_replayed(spark, "developer_sessions", {"commits": "repo_commits"}, root, build, delay, slices=slices)


def added_then_removed(spark, root, delay: str = DELAY, slices: int = SLICES):
    """Files added then removed within a day, settled as the watermark passes."""
    def build(s):
        return sq.added_then_removed(s["commits"], delay)
    return run_replayed(spark, "added_then_removed", {"commits": "repo_commits"}, root, build, delay,
                       slices=slices)


def stream_commit_geo(spark, root, delay: str = DELAY, slices: int = SLICES):
    """Geo events appended once each: exact repeats are dropped with state
    bounded by the watermark on `created_at`."""
    def build(s):
        return sq.distinct_geo_events(s["geo"], delay)
    return run_replayed(spark, "stream_commit_geo", {"geo": "commit_geo"}, root, build,
                        slices=slices)
