"""Batch forms of the event-time jobs, over the whole stored tables.

They return what the streaming jobs of `commitscope.jobs.streams` return
once their input is complete, and serve for backfills and as their yardstick.
"""

from __future__ import annotations

from commitscope.operators import sessions
from commitscope.operators import windows as win
from commitscope.sources.tables import read_table
from commitscope.streaming.replay import stored_order


def _commits(spark, root):
    return read_table(spark, root, "repo_commits")


def daily_commits_batch(spark, root):
    return win.daily_commits(win.commit_rows(_commits(spark, root)))


def sliding_commit_sizes_batch(spark, root):
    return win.sliding_commit_sizes(win.commit_rows(_commits(spark, root)))


def daily_repo_summary_batch(spark, root, min_commits: int = 20, max_committers: int = 2):
    return win.daily_repo_summary(win.commit_rows(_commits(spark, root)), min_commits, max_committers)


def commit_geo_join_batch(spark, root):
    return win.commit_geo_join(_commits(spark, root), read_table(spark, root, "commit_geo"))


def weekly_changes_by_continent_batch(spark, root):
    commits = win.commit_side(win.java_changes(_commits(spark, root)))
    return win.weekly_changes_by_continent(win.interval_join(commits, read_table(spark, root, "commit_geo")))


def running_extension_counts_batch(spark, root):
    files = win.suffix_files(stored_order(_commits(spark, root)), win.JAVA_SCALA)
    return win.running_extension_counts(files)


def running_status_changes_batch(spark, root):
    files = win.suffix_files(stored_order(_commits(spark, root)), win.JS_PY)
    return win.running_status_changes(files)


def added_then_removed_batch(spark, root):
    return win.added_then_removed(win.file_events(_commits(spark, root)))


def stream_commit_geo_batch(spark, root):
    return read_table(spark, root, "commit_geo").select("sha", "created_at", "continent").distinct()


def developer_sessions_batch(spark, root):
    return sessions.developer_sessions(_commits(spark, root))
