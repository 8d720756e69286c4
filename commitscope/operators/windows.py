"""Event-time operators: the interval join, tumbling and sliding windows,
running totals per key and the added-then-removed pattern.

Each function is written once over a DataFrame and serves both batch and
streaming input where Spark allows it: windows come from `F.window`, which
aligns to the epoch in UTC, so a batch run and a stream over the same rows
give the same windows.  The order-dependent ones (running totals, the
pattern) have a batch form here and a stateful streaming form in
`commitscope.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import (
    commit_time, committer_name, day_label, full_repo, utc_date,
)
from commitscope.operators.ordered import next_match_within, position_within



def commit_side(raw: DataFrame) -> DataFrame:
    """Commit columns of the interval join, with a top-level event time
    (`committed_at`) on which a stream can set its watermark."""
    extra = [F.col("_java_changes")] if "_java_changes" in raw.columns else []
    return raw.select("sha", full_repo("url").alias("repo"), commit_time().alias("committed_at"), *extra)


def interval_join(commits: DataFrame, geo: DataFrame, before: str = "60 minutes",
                  after: str = "30 minutes") -> DataFrame:
    """Pairs of a commit (from `commit_side`) and a geo event of the same sha
    whose time lies in [commit time - before, commit time + after], both
    ends inclusive.  On streams the time range bounds the join state."""
    c = commits.withColumnRenamed("sha", "c_sha")
    g = geo.select(F.col("sha").alias("g_sha"), "created_at", "continent")
    cond = (F.col("c_sha") == F.col("g_sha")) & \
        (F.col("created_at") >= F.col("committed_at") - F.expr(f"INTERVAL {before}")) & \
        (F.col("created_at") <= F.col("committed_at") + F.expr(f"INTERVAL {after}"))
    extra = [F.col("_java_changes")] if "_java_changes" in commits.columns else []
    return c.join(g, cond, "inner").select(F.col("c_sha").alias("sha"), "repo", "committed_at",
                                           "created_at", "continent", *extra)


def commit_geo_join(raw: DataFrame, geo: DataFrame) -> DataFrame:
    """Batch form of the commit-geo interval join."""
    return interval_join(commit_side(raw), geo)


def java_changes(commits: DataFrame) -> DataFrame:
    """Add `_java_changes`: summed changes of the commit's `.java` files."""
    names = F.col("files.filename")
    changes = F.col("files.changes")
    zipped = F.arrays_zip(names.alias("n"), changes.alias("c"))
    total = F.aggregate(F.filter(zipped, lambda f: f["n"].endswith(".java")), F.lit(0).cast("bigint"),
                        lambda acc, f: acc + F.coalesce(f["c"], F.lit(0).cast("bigint")))
    return commits.withColumn("_java_changes", total)


def weekly_changes_by_continent(pairs: DataFrame) -> DataFrame:
    """Per 7-day window of commit time (epoch-aligned, so weeks start on
    Thursday) and continent: summed `.java` changes, kept when above 0.
    `pairs` is the interval join of `java_changes(commits)` with geo."""
    w = pairs.where(F.col("continent").isNotNull()) \
        .groupBy(F.window("committed_at", "7 days").alias("w"), "continent") \
        .agg(F.sum("_java_changes").alias("amount"))
    return w.where(F.col("amount") > 0).select(F.col("w.start").alias("window_start"), "continent", "amount")


def daily_commits(commits: DataFrame, ts: str = "committed_at") -> DataFrame:
    """Commits per UTC day (tumbling one-day windows); empty days give no row."""
    w = commits.groupBy(F.window(ts, "1 day").alias("w")).agg(F.count(F.lit(1)).alias("count"))
    return w.select(F.col("w.start").alias("window_start"), day_label(utc_date(F.col("w.start"))).alias("date"),
                    "count")


def sliding_commit_sizes(commits: DataFrame, ts: str = "committed_at", threshold: int = 20) -> DataFrame:
    """Large (`total` above threshold) and small commits per 48-hour window
    sliding every 12 hours; missing stats count as small."""
    typed = commits.withColumn("type", F.when(F.col("total") > threshold, "large").otherwise("small"))
    w = typed.groupBy(F.window(ts, "48 hours", "12 hours").alias("w"), "type") \
        .agg(F.count(F.lit(1)).alias("count"))
    return w.select(F.col("w.start").alias("window_start"), "type", "count")


def commit_rows(raw: DataFrame) -> DataFrame:
    """The columns the window operators use, with a top-level event time."""
    return raw.select("sha", full_repo("url").alias("repo"), commit_time().alias("committed_at"),
                      committer_name().alias("committer"), F.col("stats.total").alias("total"))


def daily_repo_summary(commits: DataFrame, min_commits: int = 20, max_committers: int = 2,
                       ts: str = "committed_at") -> DataFrame:
    """Per repository and UTC day: commits, distinct committers, summed
    changes and every top committer (sorted, comma-joined), for groups with
    more than `min_commits` commits and at most `max_committers` committers.

    Two chained aggregations: by (day, repo, committer), then by (day, repo),
    where each group holds one small entry per committer.
    """
    rows = commits.where(F.col("repo").isNotNull())
    per = rows.groupBy(F.window(ts, "1 day").alias("w"), "repo", "committer") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("total", F.lit(0))).alias("changes"))
    grp = per.groupBy("w", "repo").agg(
        F.sum("n").alias("amountOfCommits"), F.count("committer").alias("amountOfCommitters"),
        F.sum("changes").alias("totalChanges"), F.max("n").alias("_top"),
        F.collect_list(F.struct("n", "committer")).alias("_per"))
    top = F.array_join(F.array_sort(F.transform(
        F.filter("_per", lambda x: x["n"] == F.col("_top")), lambda x: x["committer"])), ",")
    return grp.where((F.col("amountOfCommits") > min_commits) & (F.col("amountOfCommitters") <= max_committers)) \
        .select("repo", day_label(utc_date(F.col("w.start"))).alias("date"),
                F.col("amountOfCommits").cast("bigint").alias("amountOfCommits"),
                F.col("amountOfCommitters").cast("bigint").alias("amountOfCommitters"),
                F.col("totalChanges").cast("bigint").alias("totalChanges"),
                top.alias("mostPopularCommitter"))


def suffix_files(raw: DataFrame, suffixes: dict, order: str = "_stored") -> DataFrame:
    """File elements whose name ends with one of `suffixes` (suffix to
    extension label), with the commit's stored order and the file position."""
    zipped = F.arrays_zip(F.col("files.filename").alias("filename"), F.col("files.status").alias("status"),
                          F.col("files.changes").alias("changes"))
    files = raw.select(order, F.posexplode(zipped).alias("file_pos", "f")) \
        .select(order, "file_pos", "f.filename", "f.status", "f.changes")
    ext = None
    for suffix, label in suffixes.items():
        cond = F.col("filename").endswith(suffix)
        ext = F.when(cond, F.lit(label)) if ext is None else ext.when(cond, F.lit(label))
    return files.withColumn("extension", ext).where(F.col("extension").isNotNull())


JAVA_SCALA = {".java": "java", ".scala": "scala"}
JS_PY = {".js": "js", ".py": "py"}


def running_extension_counts(files: DataFrame, order: str = "_stored") -> DataFrame:
    """Per `.java` / `.scala` file in stream order: the running count of
    files of its extension, this one included."""
    ranked = position_within(files, ["extension"], [order, "file_pos"], name="_i")
    return ranked.select("extension", (F.col("_i") + 1).cast("bigint").alias("count"))


def running_status_changes(files: DataFrame, order: str = "_stored") -> DataFrame:
    """Per `.js` / `.py` file in stream order: the running sum of changes of
    its (extension, status), status `unknown` when missing, and its 1-based
    position within that key."""
    keyed = files.withColumn("status", F.coalesce("status", F.lit("unknown")))
    ranked = position_within(keyed, ["extension", "status"], [order, "file_pos"], name="_i",
                             running_sums={"_run": F.col("changes")})
    return ranked.select("extension", "status", (F.col("_i") + 1).cast("bigint").alias("seq"),
                         F.col("_run").cast("bigint").alias("changes"))


def file_events(raw: DataFrame) -> DataFrame:
    """Named file elements with a status and a repository, as events keyed by
    (repository, filename) in (time, sha, position) order.  With the stored
    order of the commits, `event` tells repeated events apart."""
    event = [F.xxhash64("_stored.file", "_stored.row").alias("event")] if "_stored" in raw.columns else []
    zipped = F.arrays_zip(F.col("files.filename").alias("filename"), F.col("files.status").alias("status"))
    ev = raw.select(full_repo("url").alias("repository"), commit_time().alias("ts"), "sha", *event,
                    F.posexplode(zipped).alias("file_pos", "f")).select("*", "f.filename", "f.status").drop("f")
    return ev.where(F.col("repository").isNotNull() & F.col("filename").isNotNull() & F.col("status").isNotNull())


def adds_and_removals(events: DataFrame) -> DataFrame:
    """The events the pattern looks at: other statuses cannot start or end a
    pair, and whatever lies between an add and its removal does not matter."""
    return events.where(F.col("status").contains("added") | F.col("status").contains("removed"))


def added_then_removed(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """Each add paired with the first later removal of the same file in the
    same repository, when that removal is less than `within_hours` later."""
    marked = next_match_within(adds_and_removals(events), ["repository", "filename"], ["ts", "sha", "file_pos"],
                               F.col("status").contains("removed"), F.col("ts"), "_removed_at")
    adds = marked.where(F.col("status").contains("added") & F.col("_removed_at").isNotNull())
    return adds.where(F.col("_removed_at") < F.col("ts") + F.expr(f"INTERVAL {within_hours} HOURS")) \
        .select("repository", "filename", F.col("ts").alias("added_at"), F.col("_removed_at").alias("removed_at"))
