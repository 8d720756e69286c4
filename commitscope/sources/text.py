"""Text corpora stored one line per row: (book, file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.operators.ordered import position_within


def text_files(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Lines of the files whose names end with `suffix` (case-sensitive)."""
    return lines.where(F.col("file_name").endswith(suffix))


def read_text_corpus(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Kept lines numbered from 1 per book in reading order (file name, then
    line number), empty lines included."""
    kept = text_files(lines, suffix).select("book", "file_name", "line_no", "line")
    ordered = position_within(kept, ["book"], ["file_name", "line_no"], name="_i")
    return ordered.select("book", "file_name", "line_no", (F.col("_i") + 1).cast("bigint").alias("line_ord"), "line")


def read_text_files(spark, path: str, glob: str | None = None) -> DataFrame:
    """Lines of the text files under `path` (recursively) whose names match
    `glob`, numbered from 1 within each file in file order.

    The text source carries no line numbers.  Each line's place is taken at
    the scan, before any shuffle: the file, the start of the file split the
    line was read from, and its increasing id within the split.  A file split
    across many tasks is therefore numbered correctly.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    numbered = position_within(raw, ["file_path"], ["_block", "_seq"], name="_i")
    return numbered.select("file_path", "file_name", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")


def book_lines_from_files(files: DataFrame) -> DataFrame:
    """(book, file_name, line_no, line) from `read_text_files` output, the
    book being the name of the folder that holds the file."""
    book = F.element_at(F.split(F.col("file_path"), "/"), -2)
    return files.select(book.alias("book"), "file_name", "line_no", "line")
