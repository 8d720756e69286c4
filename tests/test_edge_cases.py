"""Hand-built rows for the boundaries each operator decides.  All names,
shas, urls and texts here are made up for the tests."""

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from commitscope.functions import columns as C
from commitscope.operators import commits as co
from commitscope.operators import ordered, sequences as sq, text, windows as win
from commitscope.schemas import COMMIT
from commitscope.sources import access_log as al

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 3, 6, 12, 0, tzinfo=UTC)


def commit(sha, url="https://api.example/repos/own/proj/commits/x", when=T0, author="Ann", committer="Ann",
           message="msg", files=(), parents=(), stats=(1, 1, 0)):
    def person(n, d):
        return {"name": n, "email": None, "date": d}
    return {"sha": sha, "_id": None, "node_id": sha, "url": url,
            "commit": {"author": person(author, when), "committer": person(committer, when), "message": message,
                       "tree": None, "comment_count": 0, "verification": None},
            "author": None, "committer": None, "parents": [{"sha": p} for p in parents],
            "stats": None if stats is None else dict(zip(("total", "additions", "deletions"), stats)),
            "files": [dict(sha=None, filename=n, status=s, additions=c, deletions=0, changes=c, blob_url=None,
                           raw_url=None, contents_url=None, patch=None) for n, s, c in files]}


def frame(spark, rows):
    return spark.createDataFrame(rows, COMMIT)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dotted_extension(spark):
    names = ["Makefile", ".gitignore", "a.tar.gz", "a.", "v1.2/Makefile", "x.c++", "x.JS", "..."]
    assert one_col(spark, names, C.dotted_extension) == ["unknown", "gitignore", "gz", "a", "2/Makefile",
                                                         "c++", "JS", ""]


def test_word_extension(spark):
    names = ["Makefile", ".gitignore", "a.tar.gz", "a.", "v1.2/Makefile", "x.c++", "x.json"]
    assert one_col(spark, names, C.word_extension) == [None, "gitignore", "gz", None, None, None, "json"]


def test_full_repo_and_malformed_urls(spark):
    urls = ["https://h/repos/o/n/commits/s", "https://h/repos/o", "https://h/commit/s", "",
            "https://h/repos//n/commits/s"]
    assert one_col(spark, urls, C.full_repo) == ["o/n", None, None, None, None]


def test_revert_depth(spark):
    msgs = ['Revert "x"', 'Revert "Revert "x""', "Revert", "Revert RevertRevert", 'Revert "a" Revert']
    assert one_col(spark, msgs, C.revert_depth) == [1, 2, 0, 1, 1]


def test_name_id_matches_uuid_rule(spark):
    names = ["Zoë", "dev7", "", "x" * 300]
    got = one_col(spark, names, C.name_id)
    for n, g in zip(names, got):
        t = hashlib.md5(n.encode()).hexdigest().lstrip("0")
        b = bytearray(hashlib.md5(t.encode()).digest())
        b[6] = (b[6] & 0x0F) | 0x30
        assert g == int.from_bytes(bytes(b[:8]), "big", signed=True)


def test_thresholds(spark):
    rows = [commit("a", stats=(5, 19, 0)), commit("b", stats=(5, 20, 0)), commit("c", stats=None)]
    got = [r[0] for r in co.commits_with_additions(frame(spark, rows)).collect()]
    assert got == ["b"]


def test_calendar_edges(spark):
    when = [dt.datetime(2018, 12, 31, 10, tzinfo=UTC), dt.datetime(2019, 1, 1, 0, 1, tzinfo=UTC)]
    rows = [commit(str(i), when=w) for i, w in enumerate(when)]
    weeks = sorted((r.week, r.year) for r in co.weekly_commits(frame(spark, rows)).collect())
    assert weeks == [(1, 2018), (1, 2019)]
    days = sorted(r.day for r in co.weekday_commits(frame(spark, rows)).collect())
    assert days == [2, 3]


def test_day_part_hours(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    assert [r[0] for r in df.select(C.day_part(F.col("h"))).collect()] == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]


def test_interval_join_bounds(spark):
    c = frame(spark, [commit("s")])
    offsets = [-61, -60, 0, 30, 31]
    geo = spark.createDataFrame([("s", T0 + dt.timedelta(minutes=m), "Asia") for m in offsets],
                                "sha string, created_at timestamp, continent string")
    got = sorted(int((r.created_at.replace(tzinfo=UTC) - T0).total_seconds() // 60)
                 for r in win.commit_geo_join(c, geo).collect())
    assert got == [-60, 0, 30]


@pytest.mark.parametrize("statuses,expected", [
    (["added", "added", "removed"], 2), (["added", "removed", "removed"], 1),
    (["removed", "added"], 0), (["added", "modified", "removed"], 1)])
def test_added_then_removed_pairs(spark, statuses, expected):
    rows = [commit(f"s{i}", when=T0 + dt.timedelta(hours=i), files=[("f.py", s, 1)]) for i, s in enumerate(statuses)]
    assert win.added_then_removed(win.file_events(frame(spark, rows))).count() == expected


def test_added_then_removed_needs_under_a_day(spark):
    rows = [commit("a", files=[("f.py", "added", 1)]),
            commit("b", when=T0 + dt.timedelta(hours=24), files=[("f.py", "removed", 1)])]
    assert win.added_then_removed(win.file_events(frame(spark, rows))).count() == 0


def test_position_within_splits_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [(0 if rnd.random() < 0.5 else rnd.randint(1, 20), rnd.randint(0, 10 ** 6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, id long").repartition(5)
    got = {r.id: r.idx for r in ordered.position_within(df, ["k"], ["o", "id"], slices=7).collect()}
    by_key = {}
    for k, o, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append(i)
    want = {i: pos for ids in by_key.values() for pos, i in enumerate(ids)}
    assert got == want


def test_previous_and_next_within(spark):
    rows = [(1, t, t * 10, t % 3 == 0) for t in range(40)] + [(2, t, -t, False) for t in range(5)]
    df = spark.createDataFrame(rows, "k long, t long, v long, m boolean")
    prev = {(r.k, r.t): r.p for r in ordered.previous_within(df, ["k"], ["t"], "v", "p", slices=6).collect()}
    assert prev[(1, 0)] is None and prev[(1, 17)] == 160 and prev[(2, 4)] == -3
    nxt = {(r.k, r.t): r.n for r in ordered.next_match_within(df, ["k"], ["t"], F.col("m"), F.col("t"), "n",
                                                                slices=6).collect()}
    assert nxt[(1, 0)] == 3 and nxt[(1, 3)] == 6 and nxt[(1, 38)] == 39 and nxt[(1, 39)] is None and nxt[(2, 0)] is None


def seq(spark, lists):
    rows = []
    for key, values in lists.items():
        if not values:
            rows.append((key, None, None))
        for i, v in enumerate(values):
            rows.append((key, 10 * i + 3, v))
    return spark.createDataFrame(rows, "list_id long, pos long, value long")


def test_folds_with_subtraction_against_python(spark):
    lists = {1: [5, 2, 9], 2: [], 3: [None, 4], 4: [7], 5: [1, 2, 3, 4]}
    s = seq(spark, lists)
    for fold, py in (
        (lambda: sq.seq_fold_linear(s, -8, 1, g=lambda x: -x), lambda xs: _foldl(xs, lambda a, x: a - x)),
        (lambda: sq.seq_fold_linear(s, -8, -1, from_right=True), lambda xs: _foldr(xs, lambda x, a: x - a)),
        (lambda: sq.seq_fold_linear(s, -8, -1), lambda xs: _foldl(xs, lambda a, x: x - a)),
        (lambda: sq.seq_fold_left(s, lambda a, x: a - x, -8), lambda xs: _foldl(xs, lambda a, x: a - x)),
        (lambda: sq.seq_fold_right(s, lambda x, a: x - a, -8), lambda xs: _foldr(xs, lambda x, a: x - a)),
    ):
        got = dict(fold().collect())
        assert got == {k: py([v for v in vs if v is not None]) for k, vs in lists.items()}


def _foldl(xs, f, acc=-8):
    for x in xs:
        acc = f(acc, x)
    return acc


def _foldr(xs, f, acc=-8):
    for x in reversed(xs):
        acc = f(x, acc)
    return acc


def test_sequence_edges(spark):
    s = seq(spark, {1: [], 2: [None], 3: [4, None, 6, 8, 3], 4: [-3, 1]})
    assert dict(sq.seq_max(s).collect()) == {1: -2147483648, 2: -2147483648, 3: 8, 4: 1}
    assert dict(sq.seq_last(s).collect()) == {1: None, 2: None, 3: 3, 4: 1}
    assert sq.seq_first_n(s, 0).count() == 0
    assert sorted((r[0], r[1], r[2]) for r in sq.seq_filter_stride(s).collect()) == [(3, 0, 4), (3, 1, 8)]
    assert dict(sq.seq_forall(s).collect()) == {1: True, 2: True, 3: False, 4: False}
    assert sorted(tuple(r) for r in sq.seq_range(s).collect()) == [(4, i, v) for i, v in enumerate(range(-3, 2))]


def test_zip_stops_at_the_shorter(spark):
    rows = [(1, "xs", 1, 10), (1, "xs", 2, 11), (1, "xs", 5, 12), (1, "ys", 0, 20), (2, "xs", None, None)]
    df = spark.createDataFrame(rows, "pair_id long, side string, pos long, value long")
    assert [tuple(r) for r in sq.seq_zip(df).collect()] == [(1, 0, 10, 20)]
    assert sorted(tuple(r) for r in sq.seq_append(df).collect()) == [(1, 0, 10), (1, 1, 11), (1, 2, 12), (1, 3, 20)]


def book(spark, lines):
    return spark.createDataFrame(lines, "book string, file_name string, line_no long, line string")


def test_sentences_run_across_lines_and_files(spark):
    df = book(spark, [("b", "01.txt", 1, "One. Tw"), ("b", "01.txt", 2, "o.. "), ("b", "02.txt", 1, "Three."),
                      ("b", "notes.md", 1, "Skip. me.")])
    got = [tuple(r) for r in text.split_sentences(df).orderBy("sentence_no").collect()]
    assert got == [("b", 1, "One"), ("b", 2, "Two"), ("b", 3, ""), ("b", 4, "Three")]


def test_sentences_do_not_depend_on_the_size_of_line_blocks(spark):
    words = [f"w{i}" + ("." if i % 3 == 0 else "") + (".." if i == 7 else "") for i in range(1, 60)]
    silent = [("quiet", "a.txt", i, f"no dot {i} ") for i in range(30)]
    df = book(spark, [("b", f"{i // 20}.txt", i % 20, w) for i, w in enumerate(words)] + silent + [("empty", "a.txt", 0, "")])
    want = [("b", k + 1, t) for k, t in enumerate("".join(words).split(".")[:7])] \
        + [("empty", 1, ""), ("quiet", 1, "".join(r[3] for r in silent).strip())]
    for size in (1, 4, 10_000):
        assert sorted(tuple(r) for r in text.split_sentences(df, block_lines=size).collect()) == want


def test_replace_word_consumes_delimiters(spark):
    df = book(spark, [("b", "a.txt", 1, "i i went, i? it i"), ("b", "a.txt", 2, '"i"')])
    got = [r.line for r in text.replace_word(df).orderBy("line_no").collect()]
    assert got == ["I i went, i? it I", '"I"']


def test_top_words_drop_ascii_punctuation_only(spark):
    df = book(spark, [("b", "a.txt", 1, "Hello,  hello\t“quoted” it's"), ("b", "x.md", 1, "hello")])
    got = {r.word: r["count"] for r in text.top_words(df).collect()}
    assert got == {"hello": 2, "“quoted”": 1, "its": 1}


def test_access_log_short_line_and_dash_size(spark):
    lines = ['h - - [01/Oct/2018:03:58:14 +0100] "GET /a HTTP/1.0" 200 -',
             'h - - [01/Oct/2018:03:58:14 +0000] "GET /b" 200 5',
             '']
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "log_file string, line_no long, line string")
    rows = {r.line_no: r for r in al.parse_access_log(df).collect()}
    assert rows[0].bytes is None and rows[0].size == "-" and not rows[0].malformed
    assert rows[0].ts.replace(tzinfo=UTC) == dt.datetime(2018, 10, 1, 2, 58, 14, tzinfo=UTC)
    assert rows[1].malformed and rows[1].status == "5" and rows[1].size is None
    assert rows[2].malformed and rows[2].client == ""


def test_running_sums_across_slices(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([0, 0, 0, 1, 2]), i, rnd.choice([None, rnd.randint(-5, 9)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = {r.o: (r.idx, r.run) for r in ordered.position_within(df, ["k"], ["o"], running_sums={"run": F.col("v")},
                                                               slices=9).collect()}
    seen, total, want = {}, {}, {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        seen[k] = seen.get(k, -1) + 1
        total[k] = total.get(k, 0) + (v or 0)
        want[o] = (seen[k], total[k])
    assert got == want
