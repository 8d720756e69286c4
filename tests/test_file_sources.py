"""Readers of raw text and log files number lines in file order, also when
files are split into many small tasks.  The files are written by the test."""

import os
import tempfile

from commitscope.operators import logs
from commitscope.sources import access_log as al
from commitscope.sources import text as tx


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_text_files_keep_line_order_across_splits(spark):
    root = tempfile.mkdtemp(prefix="text-files-")
    chapter = [f"line {i} of the first chapter, long enough to fill a split ü" for i in range(300)]
    _write(os.path.join(root, "bookA"), "01-one.txt", chapter)
    _write(os.path.join(root, "bookA"), "02-two.txt", ["Second. Part", "", "end."])
    _write(os.path.join(root, "bookA"), "notes.md", ["not a chapter"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        files = tx.read_text_files(spark, root, "*.txt")
        rows = sorted((r.file_name, r.line_no, r.line) for r in files.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted([("01-one.txt", i + 1, x) for i, x in enumerate(chapter)]
                  + [("02-two.txt", 1, "Second. Part"), ("02-two.txt", 2, ""), ("02-two.txt", 3, "end.")])
    assert rows == want
    corpus = tx.read_text_corpus(tx.book_lines_from_files(tx.read_text_files(spark, root)))
    assert {r.book for r in corpus.collect()} == {"bookA"}
    assert corpus.count() == 303


def test_log_files_feed_the_log_queries(spark):
    root = tempfile.mkdtemp(prefix="log-files-")
    # made-up log lines for the test
    _write(root, "access_log", ['10.0.0.1 - - [01/Oct/2018:03:58:14 +0000] "POST /a HTTP/1.0" 200 10',
                                '10.0.0.2 - - [01/Oct/2018:03:59:14 +0000] "GET /b HTTP/1.0" 200 -'])
    lines = al.read_log_files(spark, root, "access_log*")
    assert [tuple(r) for r in logs.top_client(lines).collect()] == [(1, "10.0.0.1")]
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2]
