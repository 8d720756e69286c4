"""Jobs whose result no SQL statement states: checked against brute-force
Python over the same tables, against their batch form, or against the
error bounds they promise."""

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from commitscope.jobs import find_job
from tests.compare import duck, spark_rows
from tests.conftest import data_root

SF = "sf0.01"


def _table(name):
    return pq.read_table(os.path.join(data_root(SF), f"{name}.parquet")).to_pylist()


def _repo(url):
    import re
    m = re.match(r"^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$", url or "")
    return f"{m.group(1)}/{m.group(2)}" if m else None


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_running_status_changes_follow_stored_order(spark):
    rows = _table("repo_commits")
    run, seq, want = defaultdict(int), defaultdict(int), []
    for r in rows:
        for f in r["files"]:
            name = f["filename"] or ""
            ext = "js" if name.endswith(".js") else "py" if name.endswith(".py") else None
            if ext:
                key = (ext, f["status"] or "unknown")
                run[key] += f["changes"] or 0
                seq[key] += 1
                want.append((*key, seq[key], run[key]))
    for name in ("running_status_changes", "running_status_changes_batch"):
        got = spark_rows(find_job(name)(spark, data_root(SF)))
        assert sorted(got) == sorted(want), name


def test_running_extension_counts_stream_equals_batch(spark):
    a = spark_rows(find_job("running_extension_counts")(spark, data_root(SF)))
    b = spark_rows(find_job("running_extension_counts_batch")(spark, data_root(SF)))
    assert sorted(a) == sorted(b)


def test_dev_repo_components_match_union_find(spark):
    v = spark_rows(find_job("graph_vertices")(spark, data_root(SF)))
    e = spark_rows(find_job("graph_edges")(spark, data_root(SF)))
    comp = _components([r[0] for r in v], [(r[0], r[1]) for r in e])
    got = spark_rows(find_job("dev_repo_components")(spark, data_root(SF)))
    assert len(got) == len(v)
    for vid, name, kind, component, size in got:
        assert comp[vid] == (component, size), name


def test_repo_fork_families_match_union_find(spark):
    repos = {_repo(r["url"]) for r in _table("repo_commits")} - {None}
    links = spark_rows(find_job("fork_points")(spark, data_root(SF)))
    comp = _components(sorted(repos), [(a, b) for a, b, _, _ in links])
    got = spark_rows(find_job("repo_fork_families")(spark, data_root(SF)))
    assert {r[0]: (r[1], r[2]) for r in got} == comp


def test_approx_committers_within_bounds(spark):
    exact, _ = duck(data_root(SF), "SELECT repo, count(*), count(DISTINCT c) FROM (SELECT CASE WHEN "
                    "regexp_matches(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$') THEN "
                    "regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 1) || '/' || "
                    "regexp_extract(url, '^[^:/]+://[^/]+/repos/([^/]+)/([^/]+)/commits/[^/]+$', 2) END AS repo, "
                    "commit.committer.name AS c FROM repo_commits) WHERE repo IS NOT NULL GROUP BY 1")
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r[0]: (r[1], r[2]) for r in find_job("approx_committers_per_repo")(spark, data_root(SF)).collect()}
    assert got.keys() == want.keys()
    for repo, (commits, est) in got.items():
        n, d = want[repo]
        assert commits == n
        assert est == d if d <= 10 else abs(est - d) <= 0.05 * d


def test_approx_change_quantiles_rank_bounds(spark):
    from collections import defaultdict as dd
    groups = dd(list)
    for r in _table("repo_commits"):
        for f in r["files"]:
            n = f["filename"]
            if n is None:
                continue
            ext = "unknown" if "." not in n else (n.rstrip(".").rsplit(".", 1)[-1])
            groups[ext].append(f["changes"])
    for ext, files, p50, p95 in find_job("approx_change_quantiles")(spark, data_root(SF)).collect():
        vals = sorted(groups[ext])
        assert files == len(vals)
        for q, v in ((0.5, p50), (0.95, p95)):
            target, slack = math.ceil(q * files), max(1, math.ceil(0.01 * files))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (ext, q)


def test_heavy_hitters_within_bounds(spark):
    lines = [r["line"] for r in _table("access_log") if r["line"] != ""]
    counts, n = Counter(line.split(" ")[0] for line in lines), len(lines)
    got = {c: est for c, est in find_job("heavy_hitter_clients")(spark, data_root(SF)).collect()}
    for client, k in counts.items():
        if k >= 0.01 * n:
            assert client in got
        if k < 0.009 * n:
            assert client not in got
    for client, est in got.items():
        assert abs(est - counts[client]) <= 0.001 * n


def _valid_feed_line(line):
    import datetime as dt
    try:
        rec = json.loads(line)
    except ValueError:
        return False
    if not isinstance(rec, dict) or not isinstance(rec.get("sha"), str) or rec["sha"] == "":
        return False
    if not isinstance(rec.get("url"), str):
        return False
    try:
        date = rec["commit"]["committer"]["date"]
        dt.datetime.fromisoformat(date.replace("Z", "+00:00"))
    except (KeyError, TypeError, ValueError, AttributeError):
        return False
    return True


def test_commit_store_merge_is_idempotent_and_splits(spark):
    from pyspark.sql import functions as F

    from commitscope.operators import store as st
    from commitscope.sources import feed as fd
    from commitscope.sources.tables import read_table
    root = data_root(SF)
    table = st.table_candidates(read_table(spark, root, "repo_commits"))
    valid = fd.valid_commits(fd.parse_feed(read_table(spark, root, "commit_feed")))
    feed = st.feed_candidates(valid)
    once = st.merge(None, table.unionByName(feed)).checkpoint()
    twice = st.merge(once, table.unionByName(feed))
    half = st.merge(st.merge(st.merge(None, table), feed.where(F.col("_neg_seq") % 2 == 0)),
                    feed.where(F.col("_neg_seq") % 2 != 0))
    a = sorted(spark_rows(once), key=repr)
    assert a == sorted(spark_rows(twice), key=repr) == sorted(spark_rows(half), key=repr)


@pytest.mark.parametrize("name", ["commit_geo_join", "daily_commits", "stream_commit_geo"])
def test_streams_equal_their_batch_form(spark, name):
    a = spark_rows(find_job(name)(spark, data_root("sf0.001")))
    b = spark_rows(find_job(f"{name}_batch")(spark, data_root("sf0.001")))
    assert sorted(a, key=repr) == sorted(b, key=repr)
