"""Patch lines and diverged forks against plain Python.  Hand-built rows are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from commitscope.jobs import find_job
from commitscope.operators import history
from commitscope.plans import physical_plan
from tests.conftest import data_root

HEADER = re.compile(r"@@ -([0-9]+)(?:,[0-9]+)? \+([0-9]+)(?:,[0-9]+)? @@")
COMMIT = ("sha string, url string, commit struct<committer: struct<name: string, date: timestamp>>, "
          "parents array<struct<sha: string>>, files array<struct<filename: string, patch: string>>")


def _url(repo, sha):
    return f"https://h/repos/{repo}/commits/{sha}"


def _plain_lines(patch):
    old = new = None
    for line in patch.split("\n"):
        if m := HEADER.match(line):
            old, new = int(m[1]), int(m[2])
        elif old is None or line.startswith("\\"):
            continue
        elif line.startswith("-"):
            yield "removed", old, line[1:]
            old += 1
        elif line.startswith("+"):
            yield "added", new, line[1:]
            new += 1
        else:
            old, new = old + 1, new + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_patch_lines_equal_a_plain_walk(spark, tables):
    rows = pq.read_table(os.path.join(data_root(tables), "repo_commits.parquet"), columns=["sha", "url", "files"]).to_pylist()
    want = Counter()
    for r in {(r["sha"], r["url"]): r for r in rows}.values():
        for f in r["files"] or []:
            want.update((r["sha"], f["filename"], *line) for line in _plain_lines(f["patch"] or ""))
    got = find_job("patch_lines")(spark, data_root(tables)).collect()
    assert Counter((r.sha, r.filename, r.change, r.line_no, r.text) for r in got) == want


def test_patch_lines_of_odd_patches(spark):
    patches = ["no hunk\n+a\n-b", "x\n@@ -3 +5 @@ def f():\n-a\r\u2028@@ -9 +9 @@\n+b\n\n+\n\\ No newline\n+c\n@@ broken\n-z",
               "@@ -1,2 +1,2 @@\n--- a\n+++ b\n@@ -10,0 +20,3 @@\n+x\n y\n+z\n", "", None]
    raw = spark.createDataFrame([("s", _url("o/r", "s"), None, [], [("f", p) for p in patches])] * 2, COMMIT)
    got = Counter((r.change, r.line_no, r.text) for r in history.patch_lines(raw).collect())
    assert got == Counter(line for p in patches for line in _plain_lines(p or ""))


def test_divergence_of_tangled_histories(spark):
    """Merges, commits without dates, parents dated after their children, loops and missing parents."""
    draw = random.Random(4)
    rows = []
    for i in range(300):
        parents = {draw.randrange(max(0, i - 6), i) for _ in range(draw.choice((1, 1, 1, 2, 3)))} if i else set()
        parents |= {draw.randrange(300)} if draw.random() < 0.01 else set()
        day = None if draw.random() < 0.05 else f"2020-{1 + i % 300 // 27:02}-{1 + i % 27:02} 00:00:00"
        name = f"{i:03}"
        rows.append((name, _url(f"o/{draw.choice('aaabcd')}", name), day, [f"{p:03}" for p in parents] + ["gone"] * (i % 50 == 7)))
    raw = spark.createDataFrame(rows, "sha string, url string, day string, p array<string>").selectExpr(
        "sha", "url", "named_struct('committer', named_struct('name', 'x', 'date', cast(day as timestamp))) as commit",
        "transform(p, x -> named_struct('sha', x)) as parents")
    parents, histories, pairs = {r[0]: r[3] for r in rows}, defaultdict(set), set()
    home = {r[0]: r[1].split("/commits")[0][16:] for r in rows}
    for sha, repo in home.items():
        pairs |= {(home[p], repo) for p in parents[sha] if p in home and home[p] != repo and parents[p]}
        todo = [sha]
        while todo:
            if (at := todo.pop()) in parents and at not in histories[repo]:
                histories[repo].add(at)
                todo += parents[at]
    want = {(a, b, len(histories[b] - histories[a]), len(histories[a] - histories[b]), len(histories[a] & histories[b]))
            for a, b in pairs}
    assert {tuple(r) for r in history.fork_divergence(raw).collect()} == want


def test_divergence_never_broadcasts_commits(spark, monkeypatch):
    """Only tables with few rows per repository may pass through the driver, even where all are small."""
    rows = [(f"{i:02}", _url("o/b" if i > 12 and i % 2 else "o/a", f"{i:02}"), None, [(f"{p:02}",) for p in {i - 1, i - 2} if p >= 0], [])
            for i in range(24)]
    raw = spark.createDataFrame(rows, COMMIT)
    ran, checkpoint = [], type(raw).checkpoint

    def recorded(df, *args, **options):
        kept = checkpoint(df, *args, **options)
        ran.append(physical_plan(df))
        return kept

    monkeypatch.setattr(type(raw), "checkpoint", recorded)
    result = history.fork_divergence(raw)
    assert {tuple(r) for r in result.collect()} == {("o/a", "o/b", 1, 0, 23), ("o/b", "o/a", 0, 1, 23)}
    joins = re.findall(r"(SortMergeJoin|BroadcastHashJoin)(?:\(skew=true\))? \[([^]]*)\]", "\n".join([*ran, physical_plan(result)]))
    by = {how: {re.sub(r"#\d+L?", "", keys) for name, keys in joins if name == how} for how in ("SortMergeJoin", "BroadcastHashJoin")}
    assert {"sha", "parent", "line", "parent_sha"} <= by["SortMergeJoin"]
    assert by["BroadcastHashJoin"] <= {"repo", "repo_name", "child_repo_name"}
