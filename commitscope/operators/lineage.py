"""Parent links between commits, and the developer-repository graph.

Iterative graph algorithms (connected components, distance to a base commit)
run few join rounds, until nothing changes.  Each round's result is
checkpointed to the shared checkpoint folder, which keeps the plan small and
lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.columns import commit_time, committer_name, full_repo, name_id
from commitscope.session import checkpoint_root


def branch_points(raw: DataFrame) -> DataFrame:
    """Shas named as a parent more than once: m rows of the sha times n
    parent references to it, both counting repeated rows, kept when > 1.
    Both sides are reduced to one row per sha before they are joined."""
    refs = raw.select(F.explode("parents.sha").alias("sha")).groupBy("sha") \
        .agg(F.count(F.lit(1)).alias("n"))
    rows = raw.groupBy("sha").agg(F.count(F.lit(1)).alias("m"))
    return rows.join(refs, "sha").select("sha", (F.col("m") * F.col("n")).alias("times_parent")) \
        .where(F.col("times_parent") > 1)


def fork_points(raw: DataFrame) -> DataFrame:
    """Per ordered pair of different repositories joined by a parent link,
    the link whose child is earliest (ties: smaller child sha, then parent sha).

    Parent side: rows with parents and a repository; child side: each parent
    reference of a row with a repository.  Before they are joined, repeated
    rows leave the parent side, and the child side keeps the earliest child
    per parent and repository.  Both still grow with the commits, so they merge
    and neither is broadcast.
    """
    parent = raw.where(F.size("parents") > 0) \
        .select(F.col("sha").alias("parent_sha"), full_repo("url").alias("repo_name")) \
        .where(F.col("repo_name").isNotNull()).distinct()
    child = raw.select(F.col("sha").alias("child_sha"), full_repo("url").alias("child_repo_name"),
                       commit_time().alias("child_ts"), F.explode("parents.sha").alias("parent_sha")) \
        .where(F.col("child_repo_name").isNotNull()) \
        .groupBy("parent_sha", "child_repo_name").agg(F.min(F.struct("child_ts", "child_sha")).alias("c"))
    links = child.join(parent.hint("merge"), "parent_sha").where(F.col("repo_name") != F.col("child_repo_name"))
    best = links.groupBy("repo_name", "child_repo_name").agg(
        F.min(F.struct("c.child_ts", "c.child_sha", "parent_sha")).alias("b"))
    return best.select("repo_name", "child_repo_name", F.col("b.parent_sha").alias("parent_sha"),
                       F.col("b.child_sha").alias("child_sha"))


def graph_vertices(raw: DataFrame) -> DataFrame:
    """Distinct committer names (`developer`) and full repositories
    (`repository`) with their 64-bit name ids."""
    names = raw.select(committer_name().alias("name"), F.lit("developer").alias("kind"))
    repos = raw.select(full_repo("url").alias("name"), F.lit("repository").alias("kind"))
    v = names.unionByName(repos).where(F.col("name").isNotNull()).distinct()
    return v.select(name_id("name").alias("id"), "name", "kind")


def graph_edges(raw: DataFrame, bidirectional: bool = False) -> DataFrame:
    """One edge per (repository, committer) pair, repository to developer."""
    pairs = raw.select(full_repo("url").alias("r"), committer_name().alias("c")) \
        .where(F.col("r").isNotNull() & F.col("c").isNotNull()).distinct()
    e = pairs.select(name_id("r").alias("src"), name_id("c").alias("dst"), F.lit("edge").alias("attr"))
    if bidirectional:
        e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "attr")).distinct()
    return e


def connected_labels(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every vertex that has an edge with the smallest vertex of its
    connected component.

    `edges` has columns `a`, `b` (any ordered type, undirected).  Alternates
    the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014), which converge in a
    logarithmic number of rounds.  Returns (`v`, `label`).
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        # large star: every neighbour larger than u links to the minimum of u's neighbourhood
        both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        m = both.groupBy("a").agg(F.min("b").alias("mb"))
        large = both.join(m, "a").where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("x"), F.least("a", "mb").alias("y"))
        # small star: u and its smaller neighbours link to the smallest of them
        e2 = large.select(F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi")) \
            .where(F.col("lo") != F.col("hi")).distinct()
        mm = e2.groupBy("hi").agg(F.min("lo").alias("m"))
        small = e2.join(mm, "hi").select(F.col("lo").alias("x"), F.col("m").alias("y")) \
            .unionByName(mm.select(F.col("hi").alias("x"), F.col("m").alias("y")))
        nxt = small.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")) \
            .where(F.col("a") != F.col("b")).distinct().checkpoint()
        # converged when the edges form stars: no smaller end is also a larger
        # end, and every larger end has exactly one smaller end
        e = nxt
        chained = nxt.join(nxt.select(F.col("b").alias("a")), "a", "left_semi")
        shared = nxt.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        if not chained.limit(1).collect() and not shared.limit(1).collect():
            break
    else:
        raise RuntimeError(f"the labels still change after {max_rounds} rounds")
    labels = e.select(F.col("b").alias("v"), F.col("a").alias("label"))
    roots = e.select(F.col("a").alias("v"), F.col("a").alias("label"))
    return labels.unionByName(roots).distinct()


def dev_repo_components(raw: DataFrame) -> DataFrame:
    """Connected components of the developer-repository graph, each labelled
    by its smallest vertex id, with the component's size."""
    vertices = graph_vertices(raw)
    edges = graph_edges(raw).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    labels = connected_labels(edges)
    v = vertices.join(labels, vertices["id"] == labels["v"], "left") \
        .select("id", "name", "kind", F.coalesce("label", "id").alias("component"))
    sizes = v.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return v.join(sizes, "component").select("id", "name", "kind", "component", "size")


def fork_links(raw: DataFrame) -> DataFrame:
    """Links (`a`, `b`) that connect the same repositories as `fork_points`
    pairs up: everyone who holds or follows a parent commit is linked to one
    repository of that commit, so a much-forked commit adds one link per fork."""
    repo = full_repo("url").alias("repo")
    holders = raw.where(F.size("parents") > 0).select("sha", repo, F.lit(True).alias("holds"))
    followers = raw.select(F.explode("parents.sha").alias("sha"), repo, F.lit(False).alias("holds"))
    around = holders.unionByName(followers).where(F.col("repo").isNotNull()) \
        .groupBy("sha", "repo").agg(F.max("holds").alias("holds"), F.max(~F.col("holds")).alias("follows"))
    hubs = around.groupBy("sha").agg(F.min("repo").alias("a"), F.max("repo").alias("_last"),
                                     F.max("holds").alias("_held"), F.max("follows").alias("_followed")) \
        .where(F.col("_held") & F.col("_followed") & (F.col("a") != F.col("_last"))).select("sha", "a")
    return around.join(hubs, "sha").where(F.col("repo") != F.col("a")).select("a", F.col("repo").alias("b")).distinct()


def repo_fork_families(raw: DataFrame) -> DataFrame:
    """Repositories grouped by cross-repository parent links (fork points),
    each family named by its smallest repository name."""
    repos = raw.select(full_repo("url").alias("repo")).where(F.col("repo").isNotNull()).distinct()
    links = fork_links(raw)
    labels = connected_labels(links)
    fam = repos.join(labels, repos["repo"] == labels["v"], "left") \
        .select("repo", F.coalesce("label", "repo").alias("family"))
    sizes = fam.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return fam.join(sizes, "family").select("repo", "family", "family_size")


def _fewest_steps(links):
    """The links of one commit with only the shortest to each target."""
    ordered = F.sort_array(F.flatten(F.collect_list(links)))
    return F.filter(ordered, lambda x, i: (i == 0) | (x["u"] != F.get(ordered, i - 1)["u"]))


def commit_ancestry_depth(raw: DataFrame) -> DataFrame:
    """Fewest parent steps from each distinct sha back to a base commit (one
    with no known parent); NULL when no base is reachable.

    Every commit holds its shortest way found so far and links with a length
    to commits that may offer a shorter one, at first its parents.  A round
    takes over the way of each linked commit, and replaces a link to a commit
    with a single link by one that skips it.  Lines of commits thus halve each
    round, also those that only part and merge again.  A commit never has more
    links than parents, so a round writes no more than the history itself.
    """
    checkpoint_root(raw.sparkSession)
    nodes = raw.select(F.col("sha").alias("v")).distinct()
    refs = raw.select(F.col("sha").alias("v"), F.explode("parents.sha").alias("u")).distinct()
    parents = refs.join(nodes.select(F.col("v").alias("u")), "u", "left_semi").groupBy("v") \
        .agg(F.collect_list(F.struct("u", F.lit(1).cast("bigint").alias("w"))).alias("links"))
    state = nodes.join(parents, "v", "left").select(
        "v", F.when(F.col("links").isNull(), 0).cast("bigint").alias("depth"),
        F.coalesce("links", F.array().cast("array<struct<u:string,w:bigint>>")).alias("links"),
        F.coalesce(F.size("links"), F.lit(0)).cast("bigint").alias("n_parents")).checkpoint()
    n = state.count()
    before = None
    while True:
        found = state.where(F.size("links") > 0).agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "depth", "links"))).first()
        if not found[0] or found == before:  # what still has links then lies on a cycle or leads into one
            break
        before = found
        linked = state.select("v", "depth", "n_parents", F.inline("links"))
        ahead = state.select(F.col("v").alias("u"), F.col("depth").alias("_depth"), F.col("links").alias("_links"))
        skipped = F.when(F.size("_links") > 1, F.array(F.struct("u", "w"))).otherwise(
            F.transform("_links", lambda x: F.struct(x["u"].alias("u"), (x["w"] + F.col("w")).alias("w"))))
        moved = linked.join(ahead, "u").groupBy("v").agg(
            F.min(F.least("depth", F.col("w") + F.col("_depth"))).alias("depth"),
            _fewest_steps(skipped).alias("links"), F.first("n_parents").alias("n_parents"))
        # no shortest way returns to its start or is longer than the history
        useful = F.filter("links", lambda x: (x["u"] != F.col("v")) & (x["w"] < F.coalesce("depth", F.lit(n))))
        state = state.where(F.size("links") == 0).unionByName(moved.withColumn("links", useful)).checkpoint()
    return state.select(F.col("v").alias("sha"), "depth", "n_parents")
