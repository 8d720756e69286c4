"""How text filters interact: what each removes at each place of every possible order.

A document's failed filters decide at which step of an order it goes.  Orders
are numbered by their Lehmer rank, so that they stand in lexicographic order;
the orders in which a given set of failures goes at a given step then form a
few intervals of ranks.  Each set of failures adds its document counts where
an interval starts and takes them off where it ends, and running sums over the
ranks give every order's figures.  Documents are read once; all later work is
on one row per part and set of failures.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.common import map_texts
from commitscope.session import checkpoint_root

# Short, repetitive, many capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
COUNTS = ("n", "good", "toxic")


def text_failures(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """Per document `key`, `part`, the bits of the `failed` filters A to D, and a `digest` of the whole text."""
    def make():
        def work(texts: list) -> tuple[list, list]:
            failed, digests = [], []
            for t in texts:
                raw = (t or "").encode("utf-8", "replace")
                words = raw.split()
                capitals = len(raw) - len(raw.translate(None, CAPITALS))
                tests = (len(words) < LEAST_WORDS, 100 * len(set(words)) < 50 * len(words),
                         100 * capitals > 2 * len(t or ""), len(raw.translate(None, SYMBOLS)) < len(raw))
                failed.append(sum(bit << i for i, bit in enumerate(tests)))
                digests.append(hashlib.sha256(raw).digest())
            return failed, digests
        return work

    named = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.col(text).alias("text"))
    return map_texts(named, "text", ["key", "part"], "failed int, digest binary", make)


def failure_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   part: str = "source") -> DataFrame:
    """Documents per `part` and set of `failed` filters: `n`, and those labelled `good` and `toxic`.

    Of documents with equal texts, the one with the smallest key passes the
    last filter and all others fail it, also a row that only comes again.
    Null texts count as empty and a null part as ''.  Documents without a
    label count as neither good nor toxic; a label that comes several times
    counts once.
    """
    checkpoint_root(docs.sparkSession)
    marked = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("bigint")).alias("good"),
        F.max((F.col("toxic") == 1).cast("bigint")).alias("toxic"))
    one = F.lit(1).cast("bigint")
    facts = text_failures(docs, key, text, part).join(marked, "key", "left").select(
        "key", "part", "failed", "digest", one.alias("n"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS[1:]]) \
        .checkpoint()
    copy = 1 << FILTERS.index("E")
    first = facts.groupBy("digest").agg(F.min(F.struct("key", "part", "failed", *COUNTS)).alias("f")).select("f.*")
    # all documents as copies, less the first of each text, which pass
    parts = [facts.withColumn("failed", F.col("failed") + copy),
             first.select("part", (F.col("failed") + copy).alias("failed"), *[(-F.col(c)).alias(c) for c in COUNTS]), first]
    total = [x.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS]) for x in parts]
    return total[0].unionByName(total[1]).unionByName(total[2]).groupBy("part", "failed") \
        .agg(*[F.sum(c).alias(c) for c in COUNTS]).where("n > 0")


def removal_intervals(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """(failed, step, start, end): documents with these failures go at `step` in the orders of ranks start to end - 1."""
    def walk(failed: int, left: list[int], start: int):
        width = math.factorial(len(left) - 1) if left else 0
        for place, name in enumerate(left):
            at = start + place * width
            if failed >> name & 1:
                yield failed, filters - len(left) + 1, at, at + width
            else:
                yield from walk(failed, left[:place] + left[place + 1:], at)

    for failed in range(1, 1 << filters):
        yield from walk(failed, list(range(filters)), 0)


def filter_orders(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step, what the step's filter removes and what it would remove elsewhere.

    `counts` are rows as `failure_counts` gives them; the bits of `failed` stand for `names` in their order.
    An empty table gives no rows.
    """
    spark, k = counts.sparkSession, len(names)
    orders = ["".join(o) for o in itertools.permutations(names)]
    # both tables depend on the number of filters alone
    intervals = F.broadcast(spark.createDataFrame(list(removal_intervals(k)), "failed int, step int, start int, end int"))
    steps = F.broadcast(spark.createDataFrame([(r, s + 1, o, f) for r, o in enumerate(orders) for s, f in enumerate(o)],
                                              "rank int, step int, filter_order string, filter string"))
    ends = F.array(*[F.struct(F.col(at).alias("rank"), *[(sign * F.col(c)).alias(c) for c in COUNTS])
                     for at, sign in (("start", 1), ("end", -1))])
    changes = counts.join(intervals, "failed").select("part", "step", F.inline(ends))
    zeros = counts.select("part").distinct() \
        .select("part", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("step")) \
        .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"),
                *[F.lit(0).cast("bigint").alias(c) for c in COUNTS])
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.unionByName(zeros).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS]) \
        .select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS])
    bit = F.expr("shiftleft(1, place)")
    alone = counts.select("*", F.posexplode(F.array(*[F.lit(n) for n in names])).alias("place", "filter")).groupBy("part", "filter").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failed") == bit, F.col("n")).otherwise(0)).alias("unique_fails"))
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return removed.join(steps, ["rank", "step"]).join(alone, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - gone).alias("kept"), F.col("n").alias("removed"),
        (F.col("fails") - F.col("n")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"))
