"""Who and what belongs together: identities of one person, bus factors, files that change together and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import author_name, committer_name, full_repo
from commitscope.operators.lineage import connected_labels
from commitscope.operators.ordered import position_within
from commitscope.session import checkpoint_root

SPACE = r"[\s\x{85}\p{Z}]+"
FILES_PER_TASK = 500


def developer_identities(raw: DataFrame) -> DataFrame:
    """One row per person: names, emails and accounts seen together, and the rows authored and committed.

    Identities with the same email or account are one person, also through
    others.  Each email and account is one vertex that its identities link to,
    so an address that many use makes no pairs.  Names never link.
    """
    def side(role: str, counted: str, other: str):
        return F.struct(F.col(f"commit.{role}.name").alias("name"), F.col(f"commit.{role}.email").alias("email"),
                        F.col(f"{role}.id").alias("account"), F.lit(1).alias(counted), F.lit(0).alias(other))

    both = raw.select(side("author", "authored", "committed").alias("a"), side("committer", "committed", "authored").alias("c"))
    seen = both.select("a.*").unionByName(both.select("c.*"))
    email = F.regexp_replace(F.lower("email"), f"^{SPACE}|{SPACE}$", "")
    identities = seen.withColumn("email", F.when(email != "", email)).where("name is not null or email is not null or account is not null") \
        .groupBy("name", "email", "account").agg(F.sum("authored").alias("authored"), F.sum("committed").alias("committed"))
    by_email, by_account = F.concat(F.lit("e"), "email"), F.concat(F.lit("a"), F.col("account").cast("string"))
    nodes = identities.withColumn("v", F.coalesce(by_email, by_account, F.concat(F.lit("n"), "name")))
    links = nodes.where("email is not null and account is not null").select(F.col("v").alias("a"), by_account.alias("b"))
    people = nodes.join(connected_labels(links), "v", "left").groupBy(F.coalesce("label", "v").alias("person"))
    values = lambda c: F.sort_array(F.collect_set(c))
    return people.agg(values("name").alias("names"), values("email").alias("emails"), values("account").alias("accounts"),
                      F.sum("authored").alias("authored"), F.sum("committed").alias("committed")).drop("person")


def repo_bus_factor(raw: DataFrame) -> DataFrame:
    """Per repository the fewest authors who together wrote more than half of its commits."""
    entries = raw.select(full_repo("url").alias("repo"), "sha", author_name().alias("author")).dropna(subset=["repo", "author"]).distinct()
    shares = entries.groupBy("repo", "author").agg(F.count(F.lit(1)).alias("n"))
    ranked = position_within(shares.withColumn("_less", -F.col("n")), ["repo"], ["_less", "author"], "_at", {"_through": F.col("n")})
    totals = shares.groupBy("repo").agg(F.sum("n").alias("commits"), F.count(F.lit(1)).alias("authors"))
    return ranked.join(totals, "repo").where(2 * F.col("_through") > F.col("commits")) \
        .groupBy("repo", "commits", "authors").agg((F.min("_at") + 1).cast("bigint").alias("bus_factor"))


def co_changed_files(raw: DataFrame, min_commits: int = 3, files_per_task: int = FILES_PER_TASK) -> DataFrame:
    """Pairs of a repository's files that changed together in at least `min_commits` commits.

    Files with fewer commits leave first.  A commit with many of the others is
    paired in parts, each with `files_per_task` files against all.
    """
    checkpoint_root(raw.sparkSession)
    changes = raw.select(full_repo("url").alias("repo"), "sha", F.explode("files.filename").alias("file")) \
        .where("repo is not null and file is not null").distinct()
    often = changes.groupBy("repo", "file").agg(F.count(F.lit(1)).alias("commits")).where(F.col("commits") >= min_commits).checkpoint()
    kept = changes.join(often.select("repo", "file"), ["repo", "file"]).checkpoint()
    parts = kept.groupBy("repo", "sha").agg(F.ceil(F.count(F.lit(1)) / files_per_task).cast("int").alias("parts"))
    dealt = kept.join(parts, ["repo", "sha"])
    one = dealt.select("repo", "sha", F.pmod(F.xxhash64("file"), "parts").cast("int").alias("part"), F.col("file").alias("file_a"))
    other = dealt.select("repo", "sha", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("file").alias("file_b"))
    pairs = one.join(other, ["repo", "sha", "part"]).where("file_a < file_b").groupBy("repo", "file_a", "file_b") \
        .agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_commits)
    counts = lambda side: often.select("repo", F.col("file").alias(f"file_{side}"), F.col("commits").alias(f"commits_{side}"))
    return pairs.join(counts("a"), ["repo", "file_a"]).join(counts("b"), ["repo", "file_b"]) \
        .select("repo", "file_a", "file_b", "together", "commits_a", "commits_b")


def pagerank(edges: DataFrame, damping: float = 0.85, error: float = 5e-4, max_rounds: int = 200) -> DataFrame:
    """(v, rank) of the vertices of undirected edges (a, b), each rank within `error` of the exact one, relative to it.

    The ranks solve r = (1 - damping) + damping * M r.  If no vertex changes by
    more than error * (1 - damping) when the right side is applied once more,
    then, since M has no negative entries, no rank is further off than `error`
    times itself.  Chebyshev steps get there in about 25 rounds on any graph.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    degrees = both.groupBy("a").agg(F.count(F.lit(1)).alias("degree"))
    links = both.join(degrees, "a").select("a", "b", (damping / F.col("degree")).alias("w")).checkpoint()
    state = degrees.select(F.col("a").alias("v"), F.lit(1.0).alias("rank"), F.lit(1.0).alias("before")).checkpoint()
    omega = 1.0
    for step in range(max_rounds):
        sums = links.join(state.select(F.col("v").alias("a"), "rank"), "a").groupBy("b").agg(F.sum(F.col("w") * F.col("rank")).alias("sum"))
        applied = state.join(sums.withColumnRenamed("b", "v"), "v").withColumn("applied", (1 - damping) + F.col("sum"))
        omega = 1.0 if step == 0 else 1 / (1 - damping ** 2 / 2) if step == 1 else 1 / (1 - damping ** 2 * omega / 4)
        state = applied.select("v", (omega * (F.col("applied") - F.col("before")) + F.col("before")).alias("next"), "rank",
                               F.abs(F.col("applied") - F.col("rank")).alias("off")).checkpoint()
        off = state.agg(F.max("off")).first()[0]
        if off is None or off <= error * (1 - damping):
            return state.select("v", "rank")
        state = state.select("v", F.col("next").alias("rank"), F.col("rank").alias("before"))
    raise RuntimeError(f"ranks are not settled after {max_rounds} rounds")


def dev_repo_pagerank(raw: DataFrame) -> DataFrame:
    """PageRank of committers and repositories in the graph of who commits where; 0.15 without an edge."""
    rows = raw.select(F.concat(F.lit("d"), committer_name()).alias("a"), F.concat(F.lit("r"), full_repo("url")).alias("b")).distinct()
    vertices = rows.select(F.explode(F.array("a", "b")).alias("v")).where("v is not null").distinct()
    return vertices.join(pagerank(rows.where("a is not null and b is not null")), "v", "left").select(
        F.expr("substring(v, 2)").alias("name"), F.when(F.col("v").startswith("d"), "developer").otherwise("repository").alias("kind"),
        F.coalesce("rank", F.lit(0.15)).alias("rank"))
