"""Ancestry depth against a plain breadth-first search over histories made up for the tests."""

import random
from collections import defaultdict, deque

import pytest

from commitscope.operators.lineage import commit_ancestry_depth, fork_links, repo_fork_families


def plain_depths(parents: dict[str, set[str]]) -> dict[str, tuple[int | None, int]]:
    kept = {v: {u for u in us if u in parents} for v, us in parents.items()}
    children = defaultdict(list)
    for v, us in kept.items():
        for u in us:
            children[u].append(v)
    depth = {v: 0 for v, us in kept.items() if not us}
    queue = deque(depth)
    while queue:
        u = queue.popleft()
        for v in children[u]:
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    return {v: (depth.get(v), len(us)) for v, us in kept.items()}


def history(commits: int, merges: float, seed: int) -> dict[str, set[str]]:
    """A history whose merges join the newest commit with one of the 40 before it."""
    draw = random.Random(seed)
    parents = {"0": set()}
    for i in range(1, commits):
        parents[str(i)] = {str(i - 1)} | ({str(max(0, i - draw.randint(2, 40)))} if draw.random() < merges else set())
    return parents


LOOPS = {"a": {"b"}, "b": {"c"}, "c": {"a"}, "self": {"self"}, "into": {"a"}, "base": {"unknown"}, "both": {"a", "base"},
         "x": {"y", "long"}, "y": {"x", "base"}, "long": {"both"}, "p": {"q", "r"}, "q": {"p", "r"}, "r": {"p", "q"}}


@pytest.mark.parametrize("parents", [history(400, 0.1, 1), history(60, 0.6, 2), LOOPS, {}], ids=["long", "merges", "loops", "empty"])
def test_depths_equal_breadth_first_search(spark, parents):
    rows = [(v, [(u,) for u in sorted(us)]) for v, us in parents.items()]
    raw = spark.createDataFrame(rows + rows[:5], "sha string, parents array<struct<sha:string>>")
    found = {r.sha: (r.depth, r.n_parents) for r in commit_ancestry_depth(raw).collect()}
    assert found == plain_depths(parents)


def test_fork_families_link_each_repository_once(spark):
    urls = {name: f"https://host/repos/{name}/commits/c" for name in ("z/base", "a/fork", "b/fork", "c/alone", "d/x", "e/x")}
    rows = [("root", urls["z/base"], [("older",)]), ("root", urls["a/fork"], [("older",)]), ("one", urls["c/alone"], [("none",)]),
            ("two", urls["c/alone"], [("one",)]), ("start", urls["d/x"], []), ("next", urls["e/x"], [("start",)]), ("bad", "no url", [("root",)])]
    rows += [(f"child{i}", f"https://host/repos/f{i}/fork/commits/c", [("root",)]) for i in range(50)] + [("last", urls["b/fork"], [("root",)])]
    raw = spark.createDataFrame(rows * 2, "sha string, url string, parents array<struct<sha:string>>")
    assert fork_links(raw).count() == 52
    found = {r.repo: (r.family, r.family_size) for r in repo_fork_families(
        raw.selectExpr("sha", "url", "parents", "named_struct('committer', named_struct('date', timestamp'2020-01-01')) as commit")).collect()}
    alone = {"c/alone": ("c/alone", 1), "d/x": ("d/x", 1), "e/x": ("e/x", 1)}  # a commit without parents is no fork point
    assert found == alone | {r: ("a/fork", 53) for r in found.keys() - alone.keys()} and len(found) == 56
