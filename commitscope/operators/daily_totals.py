"""A stored table of daily totals per repository, kept current file by file.

The store holds two tables that only grow: `commits`, every commit's versions
by month, and `totals`, every version of a day's totals.  Applying a file looks
up which of its commits are new or newer than stored, and recomputes only the
days that these commits belong or belonged to, from the months that hold them.
The totals of a part are written before its commits.  If a run fails between
the two, the next one finds the same changes and writes the same part again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.functions.columns import full_repo, utc_date
from commitscope.session import checkpoint_root

COMMITS = "repo string, sha string, day date, seq_no bigint, present boolean, committer string, additions bigint, deletions bigint, month string, part int"
TOTALS = "repo string, day date, commits bigint, committers bigint, additions bigint, deletions bigint, part int"
PAYLOAD = ("present", "committer", "additions", "deletions")


def create_store(spark: SparkSession, store: str) -> None:
    """Start an empty store in the folder `store`."""
    spark.createDataFrame([], COMMITS).drop("part", "month").write.parquet(f"{store}/commits/part=0/month=none")
    spark.createDataFrame([], TOTALS).drop("part").write.parquet(f"{store}/totals/part=0")


def _read(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{store}/{name}")


def feed_versions(valid: DataFrame, *more: str) -> DataFrame:
    """The versions of commits that valid feed lines hold, and `more` columns; lines without a full repository are left out."""
    return valid.select(
        full_repo("url").alias("repo"), "sha", utc_date("commit.committer.date").alias("day"), "seq_no", F.lit(True).alias("present"),
        F.col("commit.committer.name").alias("committer"), F.coalesce("stats.additions", F.lit(0)).alias("additions"),
        F.coalesce("stats.deletions", F.lit(0)).alias("deletions"), *more).where(F.col("repo").isNotNull())


def _latest(versions: DataFrame, *keys: str) -> DataFrame:
    rest = ["seq_no", *[c for c in versions.columns if c not in (*keys, "seq_no")]]
    return versions.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("last")).select(*keys, "last.*")


def apply_versions(spark: SparkSession, store: str, versions: DataFrame) -> int:
    """Bring the store up to date with `versions` and return how many commits changed.

    Of a commit's versions the one with the greatest `seq_no` counts, in
    whatever order they are applied; applying one again changes nothing.
    """
    checkpoint_root(spark)
    known = _read(spark, store, "commits", COMMITS)
    new = _latest(versions, "repo", "sha")
    # a commit that moved to another day is marked as gone from the day it left, under the later number
    stored = known.groupBy("repo", "sha").agg(F.max(F.struct("seq_no", "present", "day")).alias("old"))
    changed = new.join(stored, ["repo", "sha"], "left").where(F.col("old").isNull() | (F.col("seq_no") > F.col("old.seq_no")))
    left = F.struct(F.col("old.day").alias("day"), F.lit(False).alias("present"))
    stays = F.struct("day", "present")
    moved = F.col("old.day") != F.col("day")
    rows = changed.select("repo", "sha", "seq_no", "committer", "additions", "deletions",
                          F.inline(F.when(moved, F.array(stays, left)).otherwise(F.array(stays)))) \
        .withColumn("month", F.date_format("day", "yyyy-MM")).checkpoint()
    months = [r[0] for r in rows.select("month").distinct().collect()]  # at most one per calendar month
    if not months:
        return 0
    part = (known.agg(F.max("part")).first()[0] or 0) + 1
    days = rows.select("repo", "day").distinct()
    columns = ["repo", "sha", "day", "seq_no", *PAYLOAD]
    within = known.where(F.col("month").isin(months)).select(*columns).unionByName(rows.select(*columns)) \
        .join(days, ["repo", "day"], "left_semi")
    current = _latest(within, "repo", "sha", "day").where("present")
    sums = current.groupBy("repo", "day").agg(
        F.count(F.lit(1)).alias("commits"), F.count_distinct("committer").alias("committers"),
        F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions"))
    days.join(sums, ["repo", "day"], "left").fillna(0).write.mode("overwrite").parquet(f"{store}/totals/part={part}")
    rows.select(*columns, "month").write.mode("overwrite").partitionBy("month").parquet(f"{store}/commits/part={part}")
    return rows.where("present").count()


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current totals: each day's latest version, without days that lost all commits."""
    figures = ("commits", "committers", "additions", "deletions")
    return _read(spark, store, "totals", TOTALS).groupBy("repo", "day").agg(F.max(F.struct("part", *figures)).alias("t")) \
        .select("repo", "day", *[F.col(f"t.{c}").alias(c) for c in figures]).where("commits > 0")
