"""Near duplicates by circulant MinHash, banding and exact comparison.

A document's signature needs two permutations of the 32-bit numbers and no
more: the first deals its shingles out, and the second, shifted on by one for
each further coordinate, gives all coordinates as smallest values.  Documents
that agree in all rows of a band share a bucket.  Candidates are then compared
on their full shingle sets, so that no false link remains.

No bucket is ever expanded into pairs.  Its members are first compared with
its smallest key, which connects most buckets; only members outside a bucket's
largest class are then compared with the others, in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.shingle_join import WORDS, _WordHashes, shingles
from commitscope.operators.lineage import connected_labels
from commitscope.session import checkpoint_root

THRESHOLD = 85  # percent
# A pair at the threshold shares no band with a chance of (1 - 0.85 ** ROWS) ** BANDS, under 3 in 10 million.
BANDS = 32
ROWS = 6
TASK_SHINGLES = 1 << 18
SLICE = 1024


def _permuted(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signature(made: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """`length` smallest values of a set of 64-bit hashes, one for each shift of the second permutation."""
    dealt = _permuted((made >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    least = np.full(length, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(dealt), SLICE):
        np.minimum(least, _permuted(dealt[at:at + SLICE] + shifts, 0x21F0AAAD, 0xD35A2D97).min(axis=1), out=least)
    return least


def band_values(least: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit value per band of the signature, different from band to band."""
    value = np.arange(1, bands + 1, dtype=np.uint64)
    for row in least.reshape(bands, -1).T.astype(np.uint64):
        value = (value ^ row) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value.view(np.int64)


def _signed(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def sign(batches):
        words = _WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingles(t.as_py(), words, size) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([band_values(signature(s, bands * rows), bands) if len(s) else [] for s in sets],
                             pa.list_(pa.int64()))], ["key", "n", "digest", "bands"])
    return docs.mapInArrow(sign, "key bigint, n bigint, digest binary, bands array<bigint>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def hashed(batches):
        words = _WordHashes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                    [shingles(t.as_py(), words, size).view(np.int64) for t in batch.column(1)], pa.list_(pa.int64()))],
                    ["key", "shingles"])
    return docs.mapInArrow(hashed, "key bigint, shingles array<bigint>")


def _links(tasks: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) between each task's `left` sets and its others, just enough to connect the labels that are linked."""
    def compare(task: pa.Table) -> pa.Table:
        left = task.column("left").to_numpy()
        keys, label = task.column("key").to_numpy(), task.column("label").to_numpy().copy()
        sets = [np.array(x.values).view(np.uint64) for x in task.column("shingles")]
        n = np.array([len(s) for s in sets])
        right, found = np.flatnonzero(~left), []
        if len(right):
            every = np.concatenate([sets[r] for r in right])
            starts = np.append(0, np.cumsum(n[right])[:-1])
            for i in np.flatnonzero(left):
                if (label[right] == label[i]).all():
                    continue
                at = np.searchsorted(sets[i], every)
                at[at == n[i]] = 0
                both = np.add.reduceat((sets[i][at] == every).astype(np.int64), starts)
                linked = right[100 * both >= threshold * (n[i] + n[right] - both)]
                for other, first in zip(*np.unique(label[linked], return_index=True)):
                    if other != label[i]:
                        found.append((int(keys[i]), int(keys[linked[first]])))
                        label[label == other] = label[i]
        return pa.table([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return tasks.join(sets, "key").select("task", "i", "j", "left", "key", "label", "shingles") \
        .groupBy("task", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _tasks(weight, task_shingles: int):
    return F.ceil(weight / task_shingles).cast("int")


def _first_comparisons(members: DataFrame, task_shingles: int) -> DataFrame:
    """Every bucket's smallest key against the bucket's other members."""
    pairs = members.where("key <> hub").select(F.col("hub").alias("task"), "key", "n").distinct()
    parts = pairs.groupBy("task").agg(_tasks(F.sum("n"), task_shingles).alias("parts"))
    others = pairs.join(parts, "task").select("task", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("i"), "key")
    hubs = parts.select("task", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), F.col("task").alias("key"))
    return others.withColumn("left", F.lit(False)).unionByName(hubs.withColumn("left", F.lit(True))) \
        .withColumns({"j": F.lit(0), "label": F.col("key")})


def _further_comparisons(members: DataFrame, labels: DataFrame, task_shingles: int) -> DataFrame:
    """In buckets of several classes, the members outside the largest class against all others."""
    owned = members.where("m > 2").join(labels.withColumnRenamed("v", "key"), "key", "left") \
        .withColumn("label", F.coalesce("label", "key"))
    classes = owned.groupBy("band", "label").agg(F.count(F.lit(1)).alias("c"), F.sum("n").alias("weight"))
    mixed = classes.groupBy("band").agg(F.max_by("label", F.struct("c", "label")).alias("main"), F.count(F.lit(1)).alias("classes"),
                                        F.sum("weight").alias("all"), F.max(F.struct("c", "label", "weight")).alias("most")) \
        .where("classes > 1").select("band", "main", _tasks(F.col("all"), task_shingles).alias("wide"),
                                     _tasks(F.col("all") - F.col("most.weight"), task_shingles).alias("high"))
    rest = owned.where("key <> hub").join(mixed, "band")
    own = F.xxhash64("key")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    lefts = rest.where("label <> main").select(F.col("band").alias("task"), F.pmod(own, "high").cast("int").alias("i"),
                                               every("wide").alias("j"), "key", "label", F.lit(True).alias("left"))
    rights = rest.select(F.col("band").alias("task"), every("high").alias("i"), F.pmod(own, "wide").cast("int").alias("j"),
                         "key", "label", F.lit(False).alias("left"))
    return lefts.unionByName(rights)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: int = THRESHOLD, size: int = WORDS,
                    bands: int = BANDS, rows: int = ROWS, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Per document its `n_shingles`, its `component_id`, which is the smallest key that links lead to, and whether it is `kept`.

    Documents link when their shingle sets overlap by `threshold` percent of
    their union.  One document of each component is kept, that with the
    smallest key.  Keys are integers; rows with a null key are left out, and a
    row that comes again counts once.  Null and empty texts have no shingles,
    no links, and are kept.
    """
    checkpoint_root(docs.sparkSession)
    plain = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).where("key is not null")
    signed = _signed(plain, size, bands, rows).dropDuplicates(["key", "digest"]).checkpoint()
    equal = signed.groupBy("digest").agg(F.min("key").alias("first"))
    postings = signed.join(equal.select(F.col("first").alias("key")), "key", "left_semi") \
        .select("key", "n", F.explode("bands").alias("band"))
    # neighbouring bands mostly hold the same documents: one of such equal buckets is enough
    buckets = postings.groupBy("band").agg(
        F.count(F.lit(1)).alias("m"), F.min("key").alias("hub"), F.bit_xor(F.xxhash64("key")).alias("who"),
        F.bit_xor(F.xxhash64("key", F.lit(1))).alias("mix")).where("m > 1") \
        .groupBy("m", "hub", "who", "mix").agg(F.min("band").alias("band"))
    members = postings.join(buckets.select("band", "m", "hub"), "band").checkpoint()
    sets = _sets(plain.join(members.select("key").distinct(), "key", "left_semi"), size).checkpoint()
    links = _links(_first_comparisons(members, task_shingles), sets, threshold)
    labels = connected_labels(links).checkpoint()
    more = _links(_further_comparisons(members, labels, task_shingles), sets, threshold)
    joined = connected_labels(labels.toDF("a", "b").unionByName(more)).select(F.col("v").alias("first"), "label")
    component = F.coalesce("label", "first")
    return signed.select("key", "n", "digest").join(equal, "digest").join(joined, "first", "left") \
        .withColumn("component", F.when(F.col("n") > 0, component).otherwise(F.col("key"))) \
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                (F.col("key") == F.col("component")).alias("kept"))
