"""Identities, PageRank, bus factors, sessions and kept totals against plain Python.  Hand-built rows are made up."""

import datetime as dt
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commitscope.jobs import find_job
from commitscope.operators import collaboration, daily_totals, sessions
from commitscope.sources import feed as fd
from commitscope.streaming import queries as sq
from tests.conftest import data_root
from tests.test_edge_cases import T0, commit, frame


def _rows(tables, name):
    return pq.read_table(os.path.join(data_root(tables), f"{name}.parquet")).to_pylist()


def _repo(url):
    m = re.match(r"^[^:/]+://[^/]+/repos/([^/]+/[^/]+)/commits/[^/]+$", url or "")
    return m and m[1]


def _plain_identities(rows):
    parent, people = {}, defaultdict(lambda: [set(), set(), set(), 0, 0])

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    seen = []
    for r in rows:
        for at, role in enumerate(("author", "committer")):
            who = r["commit"][role] or {}
            email = (who.get("email") or "").lower().strip() or None
            key = (who.get("name"), email, (r[role] or {}).get("id"))
            if any(x is not None for x in key):
                nodes = [(k, x) for k, x in zip("ea", key[1:]) if x is not None] or [("n", key[0])]
                parent[find(nodes[0])] = find(nodes[-1])
                seen.append((at, key, nodes[0]))
    for at, key, node in seen:
        p = people[find(node)]
        for values, x in zip(p, key):
            values.update([x] if x is not None else [])
        p[3 + at] += 1
    return sorted((sorted(n), sorted(e), sorted(a), x, y) for n, e, a, x, y in people.values())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_identities_equal_union_find(spark, tables):
    got = find_job("developer_identities")(spark, data_root(tables)).collect()
    assert sorted(tuple(r) for r in got) == _plain_identities(_rows(tables, "repo_commits"))


def test_identities_link_through_chains_but_not_names(spark):
    who = [("A", " X@a ", 1), ("B", "x@A", 2), ("C", None, 2), ("A", None, None), ("C", "", None), (None, None, None), ("D", "y", None)]
    rows = []
    for name, email, account in who:
        r = commit("s", author=name, committer=None)
        r["commit"]["author"]["email"], r["author"] = email, {"id": account}
        rows.append(r)
    got = sorted(tuple(r) for r in collaboration.developer_identities(frame(spark, rows)).collect())
    assert got == _plain_identities(rows) and (["A", "B", "C"], ["x@a"], [1, 2], 3, 0) in got


def test_ranks_equal_a_direct_solution(spark):
    draw = random.Random(2)
    edges = {(f"a{i}", f"b{min(draw.randrange(40), draw.randrange(40))}") for i in range(60) for _ in range(draw.choice([1, 1, 8]))}
    edges |= {(f"p{i}", f"p{i + 1}") for i in range(50)} | {("hub", f"leaf{i}") for i in range(300)}
    got = dict(collaboration.pagerank(spark.createDataFrame(sorted(edges) * 2, "a string, b string")).collect())
    names = sorted({v for e in edges for v in e})
    at, m = {v: i for i, v in enumerate(names)}, np.zeros((len(names),) * 2)
    for a, b in edges:
        m[at[a], at[b]] = m[at[b], at[a]] = 1
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * m / m.sum(axis=0), np.full(len(names), 0.15))
    assert set(got) == set(names) and max(abs(got[v] / exact[at[v]] - 1) for v in names) < 1e-3
    assert collaboration.pagerank(spark.createDataFrame([], "a string, b string")).count() == 0


def test_half_of_the_commits_is_not_enough(spark):
    rows = [commit(f"s{i}", author=a) for i, a in enumerate("AAABBC")] + [commit("s0", author="A")]
    assert [tuple(r) for r in collaboration.repo_bus_factor(frame(spark, rows)).collect()] == [("own/proj", 6, 3, 2)]


def test_commits_with_many_files_are_paired_in_parts(spark):
    rows = [commit(f"s{i}", files=[(f"f{k:02}", "modified", 1) for k in range(i, 25)]) for i in range(5)]
    got = {tuple(r[1:]) for r in collaboration.co_changed_files(frame(spark, rows + rows[:1]), files_per_task=4).collect()}
    times = lambda k: min(k + 1, 5)
    assert got == {(f"f{a:02}", f"f{b:02}", times(a), times(a), times(b)) for a in range(2, 25) for b in range(a + 1, 25)}


def _plain_sessions(events, gap):
    by, out = defaultdict(list), []
    for key, ts, value in events:
        by[key].append((ts, value))
    for key, own in by.items():
        own.sort(key=lambda e: e[0])
        run = [own[0]]
        for e in own[1:] + [(None, None)]:
            if e[0] is None or e[0] - run[-1][0] > gap:
                out.append((key, run[0][0], run[-1][0], len(run), [v for _, v in run]))
                run = []
            run.append(e)
    return out


def test_sessions_of_developers_equal_plain_ones(spark):
    rows = [(r["commit"]["committer"]["name"], r["commit"]["committer"]["date"].replace(tzinfo=None), _repo(r["url"]))
            for r in _rows("sf0.01", "repo_commits") if r["commit"]["committer"]["name"] is not None]
    want = [(k, a, b, n, len({v for v in vs if v})) for k, a, b, n, vs in _plain_sessions(rows, dt.timedelta(hours=2))]
    got = [tuple(r) for r in sessions.developer_sessions(spark.read.parquet(os.path.join(data_root("sf0.01"), "repo_commits.parquet"))).collect()]
    assert sorted(got) == sorted(want)


def test_visits_of_clients_equal_plain_ones(spark):
    log = find_job("parse_access_log")(spark, data_root("sf0.01")).where("ts is not null").select("client", "ts", "bytes").collect()
    want = [(k, a, b, n, sum(v or 0 for v in vs)) for k, a, b, n, vs in _plain_sessions([tuple(r) for r in log], dt.timedelta(minutes=30))]
    got = [tuple(r) for r in find_job("client_sessions")(spark, data_root("sf0.01")).collect()]
    assert sorted(got) == sorted(want)


def test_a_gap_of_exactly_two_hours_continues_a_session(spark):
    at = [0, 2 * 3600, 4 * 3600 + 1, 4 * 3600 + 1]
    rows = frame(spark, [commit(str(i), when=T0 + dt.timedelta(seconds=s)) for i, s in enumerate(at)])
    both = [sessions.developer_sessions(rows), sessions.developer_session_windows(sessions.committer_rows(rows))]
    assert [sorted(r.commits for r in df.collect()) for df in both] == [[2, 2], [2, 2]]


def test_totals_do_not_depend_on_the_order_of_files(spark, tmp_path):
    feed = spark.read.parquet(os.path.join(data_root("sf0.01"), "commit_feed.parquet"))
    versions = daily_totals.feed_versions(fd.valid_commits(fd.parse_feed(feed)).where("seq_no % 4 = 0")).withColumn("file", F.col("seq_no") % 3)
    # some commits come again later on another day
    moved = versions.where("seq_no % 5 = 0").withColumns({"seq_no": F.col("seq_no") + 1_000_000, "day": F.date_add("day", 40), "file": (F.col("file") + 1) % 3})
    versions = versions.unionByName(moved).cache()
    latest = {}
    for r in versions.orderBy("seq_no").collect():
        latest[r.repo, r.sha] = r
    days = defaultdict(list)
    for r in latest.values():
        days[r.repo, r.day].append(r)
    want = sorted((*k, len(v), len({r.committer for r in v if r.committer}), sum(r.additions for r in v), sum(r.deletions for r in v))
                  for k, v in days.items())
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        store = str(tmp_path / "".join(map(str, order)))
        daily_totals.create_store(spark, store)
        changed = [daily_totals.apply_versions(spark, store, versions.where(F.col("file") == f).drop("file")) for f in order]
        assert sorted(tuple(r) for r in daily_totals.stored_totals(spark, store).collect()) == want
        assert len(changed) == 3 or changed[3] == 0


def test_live_running_totals_survive_a_replayed_batch(spark, tmp_path):
    for day in range(3):
        frame(spark, [commit(f"{day}{i}", files=[("a.java", "added", 1), ("b.py", None, 2), ("c.scala", "added", 1)]) for i in range(4)]) \
            .coalesce(1).write.parquet(str(tmp_path / f"landing/day={day}"))
    for name, start, want in (
            ("counts", sq.start_running_extension_counts, [(e, n) for e in ("java", "scala") for n in range(1, 13)]),
            ("changes", sq.start_running_status_changes, [("py", "unknown", n, 2 * n) for n in range(1, 13)])):
        commits = sq.commit_stream(spark, str(tmp_path / "landing/*/*.parquet"), max_files_per_trigger=1)
        paths = str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")
        start(commits, *paths, available_now=True).awaitTermination()
        last = max((tmp_path / f"{name}-checkpoint/commits").glob("[0-9]*"))
        last.unlink()  # as if the run had failed before it noted its last batch as done
        (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
        start(commits, *paths, available_now=True).awaitTermination()
        assert sorted(tuple(r) for r in spark.read.parquet(f"{paths[0]}/rows").drop("batch").collect()) == want


def test_streams_close_windows_of_the_last_known_year(spark, tmp_path):
    when = [T0, T0 + dt.timedelta(hours=1), dt.datetime(9999, 12, 30, 5, tzinfo=dt.timezone.utc)]
    files = [[("f.java", "added", 3)], [("f.java", "removed", 3)], [("g.java", "added", 1)]]
    frame(spark, [commit(f"s{i}", when=w, files=f) for i, (w, f) in enumerate(zip(when, files))]) \
        .coalesce(1).write.parquet(str(tmp_path / "repo_commits.parquet"))
    geo = [(f"s{i}", w, "Asia") for i, w in enumerate(when)]
    spark.createDataFrame(geo, "sha string, created_at timestamp, continent string").coalesce(1).write.parquet(str(tmp_path / "commit_geo.parquet"))
    counts = {"daily_commits": 2, "sliding_commit_sizes": 8, "daily_repo_summary": 0, "weekly_changes_by_continent": 2,
              "added_then_removed": 1, "developer_sessions": 2}
    assert {name: find_job(name)(spark, str(tmp_path)).count() for name in counts} == counts
