"""JSON exports of commits keep every record and every microsecond.  All records are made up for the tests."""

import datetime as dt
import json

import pytest

from commitscope.schemas import COMMIT
from commitscope.sources import commits_json as cj
from tests.test_edge_cases import commit

WHEN = dt.datetime(2019, 3, 6, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)


def test_documents_hold_a_bounded_number_of_whole_records(spark, tmp_path):
    rows = [commit(str(i), when=WHEN + dt.timedelta(microseconds=i), files=[("ä\n].txt", "added", i)]) for i in range(25)]
    made = spark.createDataFrame(rows, COMMIT)
    cj.write_commits_json(made.repartition(2), str(tmp_path / "json"), records_per_file=4)
    sizes = [len(json.loads(p.read_text())) for p in (tmp_path / "json").glob("part-*") if p.stat().st_size]
    assert sum(sizes) == 25 and max(sizes) == 4 and len(sizes) <= 8
    back = cj.read_commits_json(spark, str(tmp_path / "json"))
    assert sorted(back.collect(), key=lambda r: int(r.sha)) == made.collect()


def test_json_lines_keep_microseconds(spark, tmp_path):
    made = spark.createDataFrame([commit("1", when=WHEN)], COMMIT)
    cj.write_commits_jsonl(made, str(tmp_path / "lines"))
    assert cj.read_commits_jsonl(spark, str(tmp_path / "lines")).collect() == made.collect()


@pytest.mark.parametrize("read", [cj.read_commits_json, cj.read_commits_jsonl])
def test_malformed_records_are_an_error(spark, tmp_path, read):
    (tmp_path / "bad.json").write_text('{"sha": "a", "url": \n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read(spark, str(tmp_path)).collect()
