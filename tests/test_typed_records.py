"""Records typed by field name from inferred layouts and from single lines.  All records are made up."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from commitscope.sources.feed import parse_feed, quarantine, valid_commits


FULL = {"sha": "a1", "url": "u", "commit": {"committer": {"name": "n", "date": "2020-01-02T03:04:05Z"}, "message": "m\n", "comment_count": 2},
        "author": {"id": 7, "login": "x"}, "stats": {"total": 3}, "parents": [{"sha": "p"}, {"sha": None}],
        "files": [{"filename": "f", "changes": 1}, {"filename": None, "changes": None}]}


def _instant(text):
    try:
        at = dt.datetime.fromisoformat(text)
        return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else None
    except (TypeError, ValueError):
        return None


def test_feed_lines_with_odd_optional_fields_are_valid(spark):
    lines = [json.dumps(FULL | x) for x in ({}, {"author": "bob"}, {"stats": {"total": "12", "additions": 4}}, {"files": [{"changes": "x", "filename": "f"}, 7]},
                                            {"sha": 5}, {"sha": ""}, {"url": None}, {"commit": {"committer": {"date": "2020-01-02"}}})]
    lines += ["", "[]", "{} {}", "{", '"text"']
    feed = spark.createDataFrame([(i, "f", t) for i, t in enumerate(lines)], "seq_no bigint, file_name string, line string")
    parsed = parse_feed(feed)
    good = {r.seq_no: r for r in valid_commits(parsed).collect()}
    bad = {r.seq_no: r.reason for r in quarantine(parsed).collect()}
    assert set(good) == {0, 1, 2, 3} and set(good) | set(bad) == set(range(len(lines)))
    assert bad == {4: "missing sha", 5: "missing sha", 6: "missing url", 7: "unparsable commit date"} | dict.fromkeys(range(8, 13), "malformed json")
    assert good[1].author is None and (good[2].stats.total, good[2].stats.additions) == (None, 4)
    assert good[3].files[0].filename == "f" and good[3].files[0].changes is None and good[3].files[1].filename is None
    assert good[0].asDict(True)["files"] == good[1].asDict(True)["files"]
