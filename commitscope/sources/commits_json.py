"""Commit records as JSON: JSON-lines and pretty-printed multi-line documents.

Documents are rendered JVM-side by `to_json`.  A multi-line JSON file is
read as one document, so each output file holds one JSON array of a bounded
number of records; a Python step per partition only adds the brackets and
separators around the rendered text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.schemas import COMMIT

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A multi-line document is parsed as a whole by one task, so its length is bounded.
RECORDS_PER_FILE = 5000


def _array_documents(records: int):
    """Brackets and separators that make every `records` rendered rows one JSON array."""
    def wrap(batches):
        held = 0
        for pdf in batches:
            out = []
            for value in pdf["value"]:
                out.append((",\n" if held else "[\n") + value)
                held += 1
                if held == records:
                    out.append("]")
                    held = 0
            yield pd.DataFrame({"value": out}, dtype=object)
        if held:
            yield pd.DataFrame({"value": ["]"]})
    return wrap


def write_commits_json(commits: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write commit records as pretty-printed JSON array documents, one per
    output file with at most `records_per_file` records, dates as ISO UTC text
    with microseconds."""
    rendered = commits.select(F.to_json(F.struct(*[F.col(c) for c in commits.columns]),
                                        {"pretty": "true", "timestampFormat": ISO_MICROS,
                                         "timeZone": "UTC"}).alias("value"))
    rendered.mapInPandas(_array_documents(records_per_file), "value string").write.mode("error") \
        .option("maxRecordsPerFile", records_per_file + 1).text(path)  # the closing bracket is a row too


def read_commits_json(spark: SparkSession, path: str) -> DataFrame:
    """Read multi-line JSON commit documents with the fixed commit schema; a malformed one is an error."""
    return spark.read.schema(COMMIT).option("mode", "FAILFAST").option("multiLine", True).option("timeZone", "UTC").json(path)


def read_commits_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines commits (splittable) with the fixed commit schema; a malformed line is an error."""
    return spark.read.schema(COMMIT).option("mode", "FAILFAST").option("timeZone", "UTC").json(path)


def write_commits_jsonl(commits: DataFrame, path: str) -> None:
    """Write commit records as JSON lines, dates as ISO UTC text with microseconds."""
    commits.write.mode("error").option("timestampFormat", ISO_MICROS).option("timeZone", "UTC").json(path)
