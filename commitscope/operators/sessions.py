"""Sessions: runs of a key's events in which no two neighbours lie further apart than a gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_time, committer_name, full_repo
from commitscope.operators.ordered import position_within, previous_within

DEVELOPER_GAP = "2 hours"
CLIENT_GAP = "30 minutes"


def sessions(events: DataFrame, key: str, ts: str, gap: str, *figures: Column) -> DataFrame:
    """One row per session with its `session_start`, `session_end` and `figures` over its events.

    An event exactly `gap` after the one before it continues the session.  A
    key's events are never gathered in one task, however many it has.
    """
    before = previous_within(events, [key], [ts], ts, "_before")
    starts = F.col("_before").isNull() | (F.col(ts) > F.col("_before") + F.expr(f"interval '{gap}'"))
    marked = before.withColumn("_goes_on", ~starts)
    # of events at one time, the one that starts a session has to come first
    numbered = position_within(marked, [key], [ts, "_goes_on"], "_at", {"_session": (~F.col("_goes_on")).cast("int")})
    return numbered.groupBy(key, "_session").agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), *figures).drop("_session")


def committer_rows(raw: DataFrame) -> DataFrame:
    return raw.select(committer_name().alias("committer"), commit_time().alias("ts"), full_repo("url").alias("repo")) \
        .where(F.col("committer").isNotNull() & F.col("ts").isNotNull())


def developer_sessions(raw: DataFrame, gap: str = DEVELOPER_GAP) -> DataFrame:
    """Each committer's bursts of work over all repositories."""
    return sessions(committer_rows(raw), "committer", "ts", gap, F.count(F.lit(1)).alias("commits"),
                    F.count_distinct("repo").alias("repositories"))


def developer_session_windows(rows: DataFrame, gap: str = DEVELOPER_GAP) -> DataFrame:
    """The same over `committer_rows` with a watermark, as windows that merge while commits arrive."""
    return rows.groupBy("committer", F.session_window("ts", gap)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("commits"),
        F.size(F.collect_set("repo")).cast("bigint").alias("repositories")) \
        .select("committer", "session_start", "session_end", "commits", "repositories")


def client_sessions(log: DataFrame, gap: str = CLIENT_GAP) -> DataFrame:
    """Each web client's visits, over all servers and log files."""
    rows = log.where(F.col("ts").isNotNull()).select("client", "ts", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    return sessions(rows, "client", "ts", gap, F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))
