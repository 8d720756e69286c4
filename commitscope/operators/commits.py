"""Commit-level operators: conforming, projections, aggregations and top-k.

Every operator takes the raw commit frame (the stored API record, see
`commitscope.schemas.COMMIT`) and selects only the fields it needs, so the
Parquet scan reads just those nested columns.  Repeated rows and fork copies
are counted wherever they occur: the stored history is taken as it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from commitscope.functions.columns import (
    author_name, author_time, commit_time, committer_name, day_part, dotted_extension, full_repo,
    repo_owner, repo_short_name, revert_depth, utc_date, utc_hour, word_extension,
)
from commitscope.operators.ordered import position_within, previous_within

UTC = dt.timezone.utc


def conform_commits(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One typed, flat row per stored commit row, with repository columns.

    With an `observation`, the row count and the number of rows whose url is
    malformed (NULL repo) are collected as metrics of whatever action runs
    the result, without a separate pass.
    """
    out = raw.select(
        "sha", "url",
        full_repo("url").alias("repo"), repo_owner("url").alias("owner"),
        repo_short_name("url").alias("short_repo"),
        commit_time().alias("committed_at"), author_time().alias("authored_at"),
        author_name().alias("author_name"), committer_name().alias("committer_name"),
        F.col("stats.additions").alias("additions"), F.col("stats.deletions").alias("deletions"),
        F.col("stats.total").alias("total"),
        F.size("files").cast("bigint").alias("n_files"),
        (F.size("parents") == 0).alias("is_root"),
    )
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"),
                          F.count(F.when(F.col("repo").isNull(), 1)).alias("malformed_urls"))
    return out


FILE_FIELDS = ("filename", "status", "additions", "deletions", "changes")


def file_changes(raw: DataFrame, fields: Iterable[str] = FILE_FIELDS) -> DataFrame:
    """One row per element of `files`, with its commit's sha, repo and time.

    The file array is rebuilt from the chosen sub-fields only, so large
    fields such as `patch` are never read from the scan.
    """
    fields = list(fields)
    zipped = F.arrays_zip(*[F.col(f"files.{f}").alias(f) for f in fields])
    return raw.select("sha", full_repo("url").alias("repo"), commit_time().alias("committed_at"),
                      F.posexplode(zipped).alias("file_pos", "f")) \
        .select("sha", "repo", "committed_at", "file_pos", *[F.col(f"f.{f}").alias(f) for f in fields])


def commit_shas(raw: DataFrame) -> DataFrame:
    return raw.select("sha")


def commits_with_additions(raw: DataFrame, min_additions: int = 20) -> DataFrame:
    return raw.where(F.col("stats.additions") >= min_additions).select("sha")


def files_with_deletions(raw: DataFrame, min_deletions: int = 30) -> DataFrame:
    files = file_changes(raw, ["filename", "deletions"])
    return files.where((F.col("deletions") > min_deletions) & F.col("filename").isNotNull()) \
        .select("filename")


def _names_filter(df: DataFrame, column: Column, names) -> DataFrame:
    """Keep rows whose `column` is among `names`: a list becomes an IN set,
    a one-column DataFrame a left-semi join (planned by size at run time)."""
    if isinstance(names, DataFrame):
        lookup = names.select(names.columns[0]).distinct()
        return df.join(lookup, column == lookup[lookup.columns[0]], "left_semi")
    return df.where(column.isin(list(names)))


def commits_by_committers(raw: DataFrame, names) -> DataFrame:
    """Commits of the given committer names (exact match), oldest first."""
    rows = raw.select(committer_name().alias("committer"), "sha", commit_time().alias("timestamp"))
    return _names_filter(rows, F.col("committer"), names).orderBy("timestamp", "sha")


def commit_age(raw: DataFrame, snapshot: dt.datetime = dt.datetime(2019, 10, 10, 11, 30, 29, tzinfo=UTC)
               ) -> DataFrame:
    """Seconds from commit time to a snapshot instant (negative if later)."""
    snap = int(snapshot.timestamp())
    return raw.select("sha", "url", commit_time().alias("committed_at"),
                      (F.lit(snap).cast("bigint") - F.unix_seconds(commit_time())).alias("age"))


def _time_diff() -> Column:
    return F.unix_seconds(commit_time()) - F.unix_seconds(author_time())


def commit_time_diff(raw: DataFrame) -> DataFrame:
    return raw.select("sha", "url", _time_diff().alias("commit_time_diff"))


def sample_commits(raw: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows whose sha hashes below `fraction`: the first 8 hex digits of
    MD5(`<seed>:<sha>`) as a number over 2^32.  Copies of one sha share the
    decision and the sample does not depend on partitioning."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("sha")))
    u = F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return raw.where(u < F.lit(float(fraction))).select("sha", "url", commit_time().alias("committed_at"))


def commit_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("commits"))


def extension_counts(raw: DataFrame) -> DataFrame:
    files = file_changes(raw, ["filename"]).where(F.col("filename").isNotNull())
    return files.groupBy(dotted_extension("filename").alias("extension")) \
        .agg(F.count(F.lit(1)).alias("files"))


def author_stats(raw: DataFrame, authors) -> DataFrame:
    """Summed stats per listed author name; missing stats count as 0."""
    rows = raw.select(author_name().alias("author"), "stats")
    rows = _names_filter(rows, F.col("author"), authors)
    return rows.groupBy("author").agg(*[F.sum(F.coalesce(F.col(f"stats.{c}"), F.lit(0))).alias(c)
                                        for c in ("total", "additions", "deletions")])


def revert_streaks(raw: DataFrame) -> DataFrame:
    """Per author: the deepest revert chain in one message and how many
    messages reach it (0 when the deepest is 0)."""
    msgs = raw.where(F.col("commit.message").startswith("Revert")) \
        .select(author_name().alias("author"), revert_depth(F.col("commit.message")).alias("streak"))
    per = msgs.groupBy("author", "streak").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("author").agg(F.max(F.struct("streak", "n")).alias("b"))
    return best.select("author", F.col("b.streak").alias("longest"),
                       F.when(F.col("b.streak") == 0, F.lit(0).cast("bigint"))
                       .otherwise(F.col("b.n")).alias("frequency"))


def repo_contributors(raw: DataFrame) -> DataFrame:
    rows = raw.select(repo_short_name("url").alias("repo"), committer_name().alias("committer")) \
        .where(F.col("repo").isNotNull())
    return rows.groupBy("repo").agg(F.count(F.lit(1)).alias("commits"),
                                    F.array_sort(F.collect_set("committer")).alias("committers"))


def latest_files(raw: DataFrame) -> DataFrame:
    """The newest record of each (short repo, filename), by (commit time,
    sha, file position); removed files are kept, a NULL name is one group."""
    files = _files_with_short_repo(raw)
    newest = files.groupBy("short_repo", "filename").agg(F.max(F.struct(
        "committed_at", "sha", "file_pos", "status", "additions", "deletions", "changes")).alias("m"))
    return newest.select(F.col("short_repo").alias("repo"), "filename", "m.sha", "m.committed_at",
                         "m.status", "m.additions", "m.deletions", "m.changes")


def _files_with_short_repo(raw: DataFrame, fields=FILE_FIELDS) -> DataFrame:
    fields = list(fields)
    zipped = F.arrays_zip(*[F.col(f"files.{f}").alias(f) for f in fields])
    return raw.select("sha", repo_short_name("url").alias("short_repo"), commit_time().alias("committed_at"),
                      F.posexplode(zipped).alias("file_pos", "f")) \
        .where(F.col("short_repo").isNotNull()) \
        .select("sha", "short_repo", "committed_at", "file_pos", *[F.col(f"f.{f}").alias(f) for f in fields])


def file_history(raw: DataFrame, repo: str = "lattice") -> DataFrame:
    """For one short repository name: per file, its commit shas (sorted,
    repeats kept) and summed counters."""
    rows = raw.where(repo_short_name("url") == repo)
    files = _files_with_short_repo(rows, ["filename", "additions", "deletions", "changes"]) \
        .where(F.col("filename").isNotNull())
    return files.groupBy("filename").agg(
        F.array_sort(F.collect_list("sha")).alias("shas"), F.sum("changes").alias("total"),
        F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"))


def committer_repo_stats(raw: DataFrame) -> DataFrame:
    rows = raw.select(committer_name().alias("committer"), repo_short_name("url").alias("repo"), "stats") \
        .where(F.col("repo").isNotNull())
    return rows.groupBy("committer", "repo").agg(
        F.sum("stats.total").alias("total"), F.sum("stats.additions").alias("additions"),
        F.sum("stats.deletions").alias("deletions"))


def weekly_commits(raw: DataFrame) -> DataFrame:
    """Commits per short repo, ISO week and calendar year of the same day."""
    d = utc_date(commit_time())
    rows = raw.select(repo_short_name("url").alias("repository"),
                      F.weekofyear(d).cast("int").alias("week"), F.year(d).cast("int").alias("year")) \
        .where(F.col("repository").isNotNull())
    return rows.groupBy("repository", "week", "year").agg(F.count(F.lit(1)).alias("count")) \
        .orderBy("year", "week", "repository")


def weekday_commits(raw: DataFrame) -> DataFrame:
    """Commits per weekday, Sunday 1 to Saturday 7 (UTC)."""
    return raw.select(F.dayofweek(utc_date(commit_time())).cast("int").alias("day")) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("commits_per_day"))


def repo_commits_in_year(raw: DataFrame, year: int = 2019) -> DataFrame:
    """Commits per full repository within one UTC calendar year.  The year is
    a half-open time range, which the scan can use to skip row groups."""
    lo = dt.datetime(year, 1, 1, tzinfo=UTC)
    hi = dt.datetime(year + 1, 1, 1, tzinfo=UTC)
    rows = raw.where((commit_time() >= F.lit(lo)) & (commit_time() < F.lit(hi))) \
        .select(full_repo("url").alias("repo")).where(F.col("repo").isNotNull())
    return rows.groupBy("repo").agg(F.count(F.lit(1)).alias("commits"))


def describe_column(raw: DataFrame, column: Column | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a numeric
    column (by default the seconds between authoring and committing)."""
    c = _time_diff() if column is None else column
    vals = raw.select(c.alias("v")).where(F.col("v").isNotNull())
    return vals.agg(F.count(F.lit(1)).alias("count"), F.avg("v").cast("double").alias("mean"),
                    F.stddev_samp("v").cast("double").alias("stddev"),
                    F.min("v").cast("bigint").alias("min"), F.max("v").cast("bigint").alias("max"))


def average_additions(raw: DataFrame) -> DataFrame:
    """Truncated mean of additions over commits that report stats."""
    rows = raw.where(F.col("stats").isNotNull()).select(F.col("stats.additions").alias("a"))
    return rows.agg(F.coalesce(F.expr("sum(a) div count(1)"), F.lit(0)).cast("bigint")
                    .alias("average_additions"))


def peak_hour(raw: DataFrame) -> DataFrame:
    """The UTC hour with the most changed `.js` files; hours with commits but
    no such file count 0; ties to the smaller hour."""
    js = F.size(F.filter(F.col("files.filename"), lambda n: n.endswith(".js")))
    per = raw.select(utc_hour(commit_time()).alias("hour"), js.alias("n")) \
        .groupBy("hour").agg(F.sum("n").cast("bigint").alias("files"))
    return per.orderBy(F.desc("files"), F.asc("hour")).limit(1)


def top_author(raw: DataFrame, repo: str = "nimbus-works/lattice") -> DataFrame:
    rows = raw.where(full_repo("url") == repo).select(author_name().alias("author"))
    return rows.groupBy("author").agg(F.count(F.lit(1)).alias("commits")) \
        .orderBy(F.desc("commits"), F.asc("author")).limit(1)


def top_file_formats(raw: DataFrame, k: int = 5) -> DataFrame:
    files = file_changes(raw, ["filename"]) \
        .select(word_extension("filename").alias("extension")).where(F.col("extension").isNotNull())
    return files.groupBy("extension").agg(F.count(F.lit(1)).alias("files")) \
        .orderBy(F.desc("files"), F.asc("extension")).limit(k)


def busiest_day_part(raw: DataFrame) -> DataFrame:
    rows = raw.select(day_part(utc_hour(commit_time())).alias("part"))
    return rows.groupBy("part").agg(F.count(F.lit(1)).alias("commits")) \
        .orderBy(F.desc("commits"), F.asc("part")).limit(1)


def exclusive_roles(raw: DataFrame) -> DataFrame:
    """Names that are authors or repository owners but not both: one shuffle
    on the name, keeping names seen in a single role."""
    roles = raw.select(F.explode(F.array(
        F.struct(author_name().alias("name"), F.lit("author").alias("role")),
        F.struct(repo_owner("url").alias("name"), F.lit("owner").alias("role")))).alias("r")) \
        .select("r.name", "r.role").where(F.col("name").isNotNull())
    return roles.groupBy("name").agg(F.min("role").alias("lo"), F.max("role").alias("hi")) \
        .where(F.col("lo") == F.col("hi")).select("name")


def author_ranking(raw: DataFrame) -> DataFrame:
    """0-based rank of author names by commits (descending), then the
    lower-cased name, then the name; no shared ranks."""
    counts = raw.groupBy(author_name().alias("author")).agg(F.count(F.lit(1)).alias("commits"))
    ranked = position_within(counts, [], [F.desc("commits"), F.lower(F.col("author")).asc(),
                                          F.col("author").asc()], name="rank")
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "author", "commits")


def commit_gaps(raw: DataFrame, committer: str | None = None) -> DataFrame:
    """Per committer, calendar days (UTC) since their previous commit in
    (time, sha) order; 0 for the first."""
    rows = raw.select(committer_name().alias("name"), commit_time().alias("date"), "sha",
                      utc_date(commit_time()).alias("_day"))
    if committer is not None:
        rows = rows.where(F.col("name") == committer)
    prev = previous_within(rows, ["name"], ["date", "sha"], "_day", "_prev_day")
    return prev.select("name", "date", F.coalesce(F.datediff("_day", "_prev_day"), F.lit(0))
                       .cast("int").alias("time_diff"))


def commit_heatmap(raw: DataFrame) -> DataFrame:
    """Commits per UTC weekday (Sunday 1 to Saturday 7) and hour of day."""
    rows = raw.select(F.dayofweek(utc_date(commit_time())).cast("int").alias("day"),
                      utc_hour(commit_time()).alias("hour"))
    return rows.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("commits"))


def stale_repositories(raw: DataFrame, snapshot: dt.datetime = dt.datetime(2020, 4, 1, tzinfo=UTC),
                       idle_days: int = 90) -> DataFrame:
    """Full repositories whose last commit is more than `idle_days` calendar
    days (UTC) before the snapshot instant, with that commit's time."""
    last = raw.select(full_repo("url").alias("repo"), commit_time().alias("ts")) \
        .where(F.col("repo").isNotNull()).groupBy("repo").agg(F.max("ts").alias("last_commit"))
    snap_day = snapshot.astimezone(UTC).date()
    idle = F.datediff(F.lit(snap_day), utc_date(F.col("last_commit")))
    return last.select("repo", "last_commit", idle.cast("bigint").alias("days_idle")) \
        .where(F.col("days_idle") > idle_days)
