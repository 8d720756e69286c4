"""Replay a stored table as a stream of arriving files.

A backfill or a test feeds a streaming job with history: the table is cut
into contiguous slices of its stored row order, each slice is written as new
files into the stream's source folder, and the query is run with the
`availableNow` trigger after each arrival.  Every run restarts from the
checkpoint, so a replay also exercises stop and restart.

Append-mode windows only close when the watermark passes them, and a finite
stream's watermark stops at its last row.  An end marker is one more row that
passes the jobs' filters, timed after the latest event of the data by more
than the longest window and the watermark delay.  It closes every real
window, while its own never closes and so never reaches a sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitscope.schemas import COMMIT, GEO

END_SHA = "end-of-input"
# Longer than any window or event-time range of the streaming jobs.
LONGEST_WINDOW = "15 days"
END_URL = "https://end-of-input.invalid/repos/end-of-input/end-of-input/commits/end-of-input"


def stored_order(df: DataFrame) -> DataFrame:
    """Add `_stored` (file, row) on a Parquet scan: the stored row order."""
    return df.withColumn("_stored", F.struct(F.col("_metadata.file_path").alias("file"),
                                             F.col("_metadata.row_index").alias("row")))


def slice_numbers(df: DataFrame, slices: int) -> DataFrame:
    """Add `_batch`: contiguous slices of stored order, numbered in that order.
    Uses only per-file row counts: one row per file."""
    counts = df.groupBy(F.col("_stored.file").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    files = counts.withColumn("_fi", F.row_number().over(Window.orderBy("_file")) - 1)
    j = df.join(files, F.col("_stored.file") == F.col("_file"))
    return j.withColumn("_batch", (F.col("_fi") * slices
                                   + F.floor(F.col("_stored.row") * slices / F.col("_n"))).cast("int")) \
        .drop("_file", "_n", "_fi")


def marker_time(latest: list[DataFrame], delay: str) -> Column:
    """When an end marker must be timed; `latest` are one-column frames of event times.

    The time stays a column, since it may lie beyond the dates that Python knows."""
    after = F.expr(f"interval '{delay}'") + F.expr(f"interval '{LONGEST_WINDOW}'")
    times = [df.toDF("t").agg(F.unix_micros(F.max("t") + after)).first()[0] for df in latest]
    return F.timestamp_micros(F.lit(max((t for t in times if t is not None), default=0)))


def _last(marker: DataFrame) -> DataFrame:
    return marker.withColumn("_stored", F.struct(F.lit("~end").alias("file"), F.lit(0).cast("bigint").alias("row")))


def commit_end_marker(spark: SparkSession, at: Column) -> DataFrame:
    """One commit row that passes every commit job's filters."""
    person = {"name": END_SHA}
    file = {"sha": END_SHA, "filename": "end-of-input.java", "status": "added", "additions": 1, "deletions": 0, "changes": 1}
    row = {"sha": END_SHA, "node_id": END_SHA, "url": END_URL,
           "commit": {"author": person, "committer": person, "message": END_SHA, "tree": {"sha": END_SHA}, "comment_count": 0},
           "parents": [], "stats": {"total": 1, "additions": 1, "deletions": 0}, "files": [file]}
    timed = F.col("commit").withField("committer.date", at).withField("author.date", at)
    return _last(spark.createDataFrame([row], COMMIT).withColumn("commit", timed))


def geo_end_marker(spark: SparkSession, at: Column) -> DataFrame:
    return _last(spark.createDataFrame([(END_SHA, None, "end-of-input")], GEO).withColumn("created_at", at))


def replay(sources: dict[str, tuple[DataFrame, str]], start: Callable[[], StreamingQuery],
           slices: int = 3, markers: dict[str, DataFrame] | None = None) -> None:
    """Feed each source folder slice by slice and run the query after each.

    `sources` maps a name to (frame with `_stored`, source folder).  Slice i
    of every source is written before run i; the end markers, if any, form
    one more arrival, and the query is started a last time after it.  `start` starts the query (with the availableNow
    trigger and a fixed checkpoint) and returns it.
    """
    if slices <= 1:
        for df, folder in sources.values():
            df.write.mode("error").parquet(f"{folder}/arrival-000000")
        q = start()
        q.awaitTermination()
        _raise(q)
    else:
        numbered = {k: (slice_numbers(df, slices), folder) for k, (df, folder) in sources.items()}
        batches = sorted({r[0] for df, _ in numbered.values()
                          for r in df.select("_batch").distinct().collect()})
        for b in batches:
            for df, folder in numbered.values():
                df.where(F.col("_batch") == b).drop("_batch").write.mode("error") \
                    .parquet(f"{folder}/arrival-{b:06d}")
            q = start()
            q.awaitTermination()
            _raise(q)
    # a last start from the checkpoint: with end markers it closes the open
    # windows; without, it must find nothing new and write nothing twice
    if markers:
        for k, m in markers.items():
            m.select(*sources[k][0].columns).write.mode("error").parquet(f"{sources[k][1]}/arrival-end")
    q = start()
    q.awaitTermination()
    _raise(q)


def run_once(start: Callable[[], StreamingQuery]) -> None:
    """Start the query, wait for it to finish the available input, and raise
    its error if it failed."""
    q = start()
    q.awaitTermination()
    _raise(q)


def _raise(q: StreamingQuery) -> None:
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def slice_by_value(df: DataFrame, column: str, slices: int) -> DataFrame:
    """Add `_batch`: `slices` equal-width ranges of a numeric column, numbered
    in its order (one small aggregate finds the bounds)."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return df.withColumn("_batch", F.lit(0))
    width = max(1, -(-(hi - lo + 1) // slices))
    return df.withColumn("_batch", F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("int"))
