"""Repository history over time: cohorts of committers, file versions, patch lines and diverged forks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_time, committer_name, full_repo, utc_date
from commitscope.operators.lineage import fork_points
from commitscope.operators.ordered import next_match_within
from commitscope.session import checkpoint_root

# Header of a hunk in a unified diff; (?dm) lets only line feeds end lines.
HUNK = r"@@ -(\d+)(?:,\d+)? \+(\d+)(?:,\d+)? @@"
BEFORE_HUNK = rf"(?dm)(?=^{HUNK})"


def contributor_retention(raw: DataFrame) -> DataFrame:
    """Committers active per month after the month of their first commit, by that first month.

    Every name is reduced to its distinct months before anything is shuffled.
    """
    day = utc_date(commit_time())
    months = raw.select(committer_name().alias("name"), (12 * F.year(day) + F.month(day) - 1).alias("month")) \
        .where(F.col("name").isNotNull() & F.col("month").isNotNull()) \
        .groupBy("name").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month")) \
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    # everyone is active in their first month
    size = F.first("active").over(Window.partitionBy("first").orderBy("months_since"))
    return active.select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
                         "months_since", "active", size.alias("cohort_size"))


def file_versions(raw: DataFrame) -> DataFrame:
    """One row per version of a file, from its change until the file's next change.

    Of changes at the same time the one with the greatest (sha, url, position)
    counts.  A removal ends a version and starts none.
    """
    fields = F.arrays_zip(F.col("files.filename").alias("filename"), F.col("files.status").alias("status"),
                          F.col("files.sha").alias("file_sha"))
    changes = raw.select("sha", "url", full_repo("url").alias("repo"), commit_time().alias("valid_from"),
                         F.posexplode(fields).alias("at", "f")) \
        .where(F.col("repo").isNotNull() & F.col("valid_from").isNotNull() & F.col("f.filename").isNotNull())
    last = changes.groupBy("repo", F.col("f.filename").alias("filename"), "valid_from") \
        .agg(F.max(F.struct("sha", "url", "at", "f.status", "f.file_sha")).alias("c"))
    ended = next_match_within(last, ["repo", "filename"], "valid_from", F.lit(True), F.col("valid_from"), "valid_to")
    return ended.where(~F.coalesce(F.col("c.status").contains("removed"), F.lit(False))) \
        .select("repo", "filename", "valid_from", "valid_to", "c.sha", "c.file_sha")


def patch_lines(raw: DataFrame) -> DataFrame:
    """One row per added or removed line of all patches, with its line number.

    A patch is cut into hunks.  The lines that one side of a hunk shows are
    numbered by their places among themselves, so no running count is needed
    and the work grows with the length of the patch.  Rows with equal sha and
    url count once.
    """
    files = F.arrays_zip(F.col("files.filename").alias("filename"), F.col("files.patch").alias("patch"))
    commits = raw.select("sha", "url", F.filter(files, lambda f: f["patch"].isNotNull()).alias("files")) \
        .where(F.size("files") > 0).dropDuplicates(["sha", "url"])
    hunks = commits.select("sha", full_repo("url").alias("repo"), F.explode("files").alias("f")) \
        .select("sha", "repo", "f.filename", F.explode(F.split("f.patch", BEFORE_HUNK)).alias("hunk")) \
        .where(F.col("hunk").rlike("^" + HUNK))

    def shown(start: int, own: str, other: str) -> Column:
        """Numbered lines of one side: all but its header, remarks and the `other` side's."""
        first = F.regexp_extract("hunk", "^" + HUNK, start).cast("bigint")
        body = F.split("hunk", "\n")
        lines = F.filter(F.slice(body, 2, F.size(body)), lambda line: ~line.startswith(other) & ~line.startswith("\\"))
        numbered = F.transform(lines, lambda line, at: F.struct(
            F.lit("added" if own == "+" else "removed").alias("change"), (first + at).alias("line_no"), line.alias("line")))
        return F.filter(numbered, lambda n: n["line"].startswith(own))

    return hunks.select("sha", "repo", "filename", F.explode(F.concat(shown(1, "-", "+"), shown(2, "+", "-"))).alias("n")) \
        .select("sha", "repo", "filename", "n.change", "n.line_no", F.substr("n.line", F.lit(2)).alias("text"))


def _lines_of_commits(commits: DataFrame, links: DataFrame) -> DataFrame:
    """Every `sha` with the `line` that it lies on and its place `at` on it, from 0 at the oldest.

    A line is a chain of commits in which each is the next one's parent.  A
    commit takes its greatest earlier parent, and a parent its smallest such
    child.  Links to a later or equally old commit are never taken, so lines
    have no loops whatever the data.  Distances to the start of a line double
    each round; settled commits are not joined again, which keeps the keys of
    every join unique.  The joins merge, as in `fork_divergence`.
    """
    taken = links.where("parent_age < age").groupBy("sha").agg(F.max(F.struct("parent_age", "parent")).alias("p")) \
        .groupBy(F.col("p.parent").alias("parent")).agg(F.min("sha").alias("sha"))
    state = commits.join(taken.hint("merge"), "sha", "left").select(
        "sha", F.coalesce("parent", "sha").alias("line"), F.col("parent").isNotNull().cast("bigint").alias("at"),
        F.col("parent").isNull().alias("settled")).checkpoint()
    while not state.where("not settled").isEmpty():
        below = state.select(F.col("sha").alias("line"), F.col("line").alias("next"), F.col("at").alias("more"),
                             F.col("settled").alias("done"))
        moved = state.where("not settled").join(below.hint("merge"), "line") \
            .select("sha", F.col("next").alias("line"), (F.col("at") + F.col("more")).alias("at"), F.col("done").alias("settled"))
        state = state.where("settled").unionByName(moved).checkpoint()
    return state.drop("settled")


def fork_divergence(raw: DataFrame) -> DataFrame:
    """Commits that each fork is ahead of and behind the repository it came from.

    Whoever has a commit in its history has all older ones on its line too, so
    a history is kept as the highest place per line instead of a set of
    commits.  Rounds follow only links between lines, from the places that
    the last round added, until none is new.  Joins on commits and lines merge:
    a broadcast in each of them would send the history through the driver again
    and again.
    """
    checkpoint_root(raw.sparkSession)
    age = F.struct(F.coalesce(F.unix_micros(commit_time()), F.lit(0)).alias("time"), "sha")
    commits = raw.groupBy("sha").agg(F.min(age).alias("age")).checkpoint()
    links = raw.select("sha", F.explode("parents.sha").alias("parent")).distinct().join(commits.hint("merge"), "sha") \
        .join(commits.select(F.col("sha").alias("parent"), F.col("age").alias("parent_age")).hint("merge"), "parent")
    places = _lines_of_commits(commits, links)
    ends = places.select(F.col("sha").alias("parent"), F.col("line").alias("to_line"), F.col("at").alias("to_at"))
    crossing = links.select("sha", "parent").join(places.hint("merge"), "sha").join(ends.hint("merge"), "parent") \
        .where("line <> to_line or to_at > at").groupBy("line", "at", "to_line").agg(F.max("to_at").alias("to_at")).checkpoint()

    pairs = fork_points(raw).select("repo_name", "child_repo_name").checkpoint()
    wanted = pairs.select(F.explode(F.array("repo_name", "child_repo_name")).alias("repo")).distinct()
    known = raw.select(full_repo("url").alias("repo"), "sha").join(wanted, "repo").join(places.hint("merge"), "sha") \
        .groupBy("repo", "line").agg(F.max("at").alias("top")).withColumn("before", F.lit(-1).cast("bigint")).checkpoint()
    while not (grown := known.where("top > before")).isEmpty():
        reached = grown.join(crossing.hint("merge"), "line").where("at > before and at <= top") \
            .select("repo", F.col("to_line").alias("line"), F.col("to_at").alias("top"), F.lit(-1).cast("bigint").alias("before"))
        # what was known before this round is settled; only higher places go on
        known = known.select("repo", "line", "top", F.col("top").alias("before")).unionByName(reached) \
            .groupBy("repo", "line").agg(F.max("top").alias("top"), F.max("before").alias("before")).checkpoint()

    sizes = known.groupBy("repo").agg(F.sum(F.col("top") + 1).alias("n"))
    parent = known.select(F.col("repo").alias("repo_name"), "line", F.col("top").alias("parent_top"))
    child = known.select(F.col("repo").alias("child_repo_name"), "line", F.col("top").alias("child_top"))
    shared = pairs.join(parent, "repo_name").join(child.hint("merge"), ["child_repo_name", "line"]) \
        .groupBy("repo_name", "child_repo_name").agg(F.sum(F.least("parent_top", "child_top") + 1).alias("shared"))
    return shared.join(sizes.select(F.col("repo").alias("repo_name"), F.col("n").alias("parent_n")), "repo_name") \
        .join(sizes.select(F.col("repo").alias("child_repo_name"), F.col("n").alias("child_n")), "child_repo_name") \
        .select("repo_name", "child_repo_name", (F.col("child_n") - F.col("shared")).alias("ahead"),
                (F.col("parent_n") - F.col("shared")).alias("behind"), "shared")
