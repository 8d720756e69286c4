"""Stateful stream operators: running totals and the added-then-removed pattern.

A running total has one output row per input row, which an aggregation cannot
give.  Each micro-batch finds the positions and sums within itself, split over
tasks however large a key is, and adds the totals that the batch before it
stored.  Rows and totals go to folders named by batch id, so a batch that is
replayed after a failure replaces what it wrote and changes nothing.

The pattern is a stream-stream join of adds with removals, whose time range
and watermark bound the pending adds, and then the first removal of each add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitscope.operators.ordered import position_within
from commitscope.operators.windows import adds_and_removals

ORDER = ["_stored", "file_pos"]


def start_running_totals(files: DataFrame, path: str, checkpoint: str, keys: list[str], number: str, sums: tuple[str, ...] = (),
                         available_now: bool = False) -> StreamingQuery:
    """Write each file row's `keys`, its 1-based `number` within them and running `sums` to `path`/rows.

    `files` need `_stored` and `file_pos`, which order the rows of a micro-batch.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        local = position_within(batch.select(*keys, *ORDER, *sums), keys, ORDER, "_at", {f"_sum_{c}": F.col(c) for c in sums})
        rows = local.select(*keys, (F.col("_at") + 1).cast("bigint").alias(number), *[F.col(f"_sum_{c}").cast("bigint").alias(c) for c in sums])
        values = [number, *sums]
        if batch_id:
            before = spark.read.schema(rows.schema).parquet(f"{path}/totals/batch={batch_id - 1}")
            known = before.select(*keys, *[F.col(c).alias(f"_before_{c}") for c in values])
            rows = rows.join(known, keys, "left").select(
                *keys, *[(F.col(c) + F.coalesce(f"_before_{c}", F.lit(0))).alias(c) for c in values])
        rows.write.mode("overwrite").parquet(f"{path}/rows/batch={batch_id}")
        reached = spark.read.schema(rows.schema).parquet(f"{path}/rows/batch={batch_id}")
        if batch_id:
            reached = reached.unionByName(before)
        reached.groupBy(*keys).agg(F.max(F.struct(*values)).alias("last")).select(*keys, "last.*") \
            .write.mode("overwrite").parquet(f"{path}/totals/batch={batch_id}")

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def added_then_removed(events: DataFrame, delay: str, within_hours: int = 24) -> DataFrame:
    """Each add with the first later removal of the same file, if that comes less than `within_hours` after it.

    `event` tells repeated events apart.  A pair is emitted once no earlier
    removal can arrive any more.
    """
    ev = adds_and_removals(events).withWatermark("ts", delay)
    order = ("ts", "sha", "file_pos")
    adds = ev.where(F.col("status").contains("added")).select("repository", "filename", "event", *[F.col(c).alias(f"a_{c}") for c in order])
    removals = ev.where(F.col("status").contains("removed")).select(
        F.col("repository").alias("r_repository"), F.col("filename").alias("r_filename"), *[F.col(c).alias(f"r_{c}") for c in order])
    place = lambda side: F.struct(*[F.col(f"{side}_{c}").alias(c) for c in order])
    pairs = adds.join(removals, (F.col("repository") == F.col("r_repository")) & (F.col("filename") == F.col("r_filename"))
                      & (F.col("r_ts") >= F.col("a_ts")) & (F.col("r_ts") < F.col("a_ts") + F.expr(f"INTERVAL {within_hours} HOURS"))
                      & (place("r") > place("a")))
    # as a number, the removal's time is no second event time
    return pairs.select("repository", "filename", "event", "a_ts", "a_sha", "a_file_pos", F.unix_micros("r_ts").alias("removed")) \
        .groupBy("repository", "filename", "event", "a_ts", "a_sha", "a_file_pos").agg(F.min("removed").alias("removed")) \
        .select("repository", "filename", F.col("a_ts").alias("added_at"), F.timestamp_micros("removed").alias("removed_at"))
