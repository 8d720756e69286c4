"""Operators over many ordered lists stored long: one row per element.

A table `(key, pos, value)` holds one list per key, ordered by `pos`; an
empty list is a single row with NULL `pos`, and a NULL `value` is an
undefined element.  Aggregates per list are plain grouped aggregations with
partial aggregation before the shuffle.  Positions within a list come from
`commitscope.operators.ordered`, which splits a very long list across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.operators.ordered import position_within

INT_MIN = -2147483648


def _elements(seq: DataFrame, key: str) -> DataFrame:
    return seq.where(F.col("pos").isNotNull())


def _keys(seq: DataFrame, key: str) -> DataFrame:
    return seq.select(key).distinct()


def seq_sum(seq: DataFrame, key: str = "list_id") -> DataFrame:
    return seq.groupBy(key).agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("sum"))


def seq_max(seq: DataFrame, key: str = "list_id", default: int = INT_MIN) -> DataFrame:
    return seq.groupBy(key).agg(F.coalesce(F.max("value"), F.lit(default)).cast("bigint").alias("max"))


def seq_last(seq: DataFrame, key: str = "list_id") -> DataFrame:
    return seq.groupBy(key).agg(F.max_by("value", "pos").alias("last"))


def seq_first_match(seq: DataFrame, n: int = 4, key: str = "list_id") -> DataFrame:
    """First defined value (by pos) divisible by `n`; NULL if none."""
    hit = F.col("value").isNotNull() & F.col("pos").isNotNull() & ((F.col("value") % n) == 0)
    return seq.groupBy(key).agg(F.min_by(F.when(hit, F.col("value")), F.when(hit, F.col("pos"))).alias("value"))


def seq_positions(seq: DataFrame, key: str = "list_id", name: str = "idx") -> DataFrame:
    """Elements with their 0-based position in the list."""
    return position_within(_elements(seq, key), [key], ["pos"], name=name)


def _first(elements: DataFrame, n: int, key: str, name: str) -> DataFrame:
    """The first `n` rows per key with their 0-based position.  A task sends on
    at most `n` rows of a key, so a very long list does no harm."""
    place = F.row_number().over(Window.partitionBy(key).orderBy("pos"))
    return elements.withColumn(name, place).where(F.col(name) <= n).withColumn(name, F.col(name) - 1)


def seq_first_n(seq: DataFrame, n: int = 10, key: str = "list_id") -> DataFrame:
    if n <= 0:
        return seq.where(F.lit(False)).select(key, F.lit(0).alias("idx"), "value")
    return _first(_elements(seq, key), n, key, "idx") \
        .select(key, F.col("idx").cast("int").alias("idx"), "value")


def _head_above(seq: DataFrame, x: int, n: int, key: str) -> DataFrame:
    above = _elements(seq, key).where(F.col("value") > x)
    return _first(above, n, key, "_k")


def seq_head_sum(seq: DataFrame, x: int = 25, n: int = 10, key: str = "list_id") -> DataFrame:
    """Sum of the first `n` defined values above `x` (0 if none)."""
    sums = _head_above(seq, x, n, key).groupBy(key).agg(F.sum("value").alias("_s"))
    return _keys(seq, key).join(sums, key, "left") \
        .select(key, F.coalesce("_s", F.lit(0)).cast("bigint").alias("sum"))


def seq_head_average(seq: DataFrame, x: int = 2, n: int = 5, key: str = "list_id") -> DataFrame:
    """Truncated mean of the first `n` defined values above `x` (0 if none)."""
    if n <= 0:
        return _keys(seq, key).select(key, F.lit(0).cast("bigint").alias("average"))
    agg = _head_above(seq, x, n, key).groupBy(key).agg(F.expr("sum(value) div count(1)").alias("_a"))
    return _keys(seq, key).join(agg, key, "left") \
        .select(key, F.coalesce("_a", F.lit(0)).cast("bigint").alias("average"))


def _even(c: Column) -> Column:
    return (c % 2) == 0


def seq_filter(seq: DataFrame, predicate: Callable[[Column], Column] = _even, key: str = "list_id") -> DataFrame:
    """Defined elements that satisfy `predicate`, renumbered in order."""
    kept = _elements(seq, key).where(F.col("value").isNotNull() & predicate(F.col("value")))
    return position_within(kept, [key], ["pos"], name="idx") \
        .select(key, F.col("idx").cast("int").alias("idx"), "value")


def seq_filter_stride(seq: DataFrame, predicate: Callable[[Column], Column] = _even,
                      key: str = "list_id") -> DataFrame:
    """Filter, then keep every second survivor starting with the first."""
    f = seq_filter(seq, predicate, key)
    return f.where((F.col("idx") % 2) == 0).select(key, (F.col("idx") / 2).cast("int").alias("idx"), "value")


def _plus_two(c: Column) -> Column:
    return c + 2


def seq_map(seq: DataFrame, f: Callable[[Column], Column] = _plus_two, key: str = "list_id") -> DataFrame:
    return _elements(seq, key).select(key, "pos", f(F.col("value")).alias("value"))


def seq_forall(seq: DataFrame, predicate: Callable[[Column], Column] = _even, key: str = "list_id") -> DataFrame:
    """Whether every defined value satisfies `predicate` (true if none)."""
    return seq.groupBy(key).agg(F.coalesce(F.bool_and(predicate(F.col("value"))), F.lit(True)).alias("all_match"))


def count_passing_groups(grades: DataFrame, key: str = "student_id", value: str = "grade",
                         lowest: int = 4, mean_at_least: float = 5.75, exact_mean: bool = False) -> DataFrame:
    """Number of keys with at least one value, none below `lowest`, and a
    mean (truncated, unless `exact_mean`) of at least `mean_at_least`."""
    mean = F.expr(f"sum({value}) / count({value})") if exact_mean else F.expr(f"sum({value}) div count({value})")
    per = grades.groupBy(key).agg(F.count(value).alias("_n"), F.min(value).alias("_lo"), mean.alias("_m"))
    ok = per.where((F.col("_n") > 0) & (F.col("_lo") >= lowest) & (F.col("_m") >= mean_at_least))
    return ok.agg(F.count(F.lit(1)).alias("passing"))


def first_balanced_group(seq: DataFrame, key: str = "list_id") -> DataFrame:
    """Length of the first list (by key) whose first value equals the sum of
    the others, NULL values as 0; NULL if no list qualifies."""
    v = F.coalesce(F.col("value"), F.lit(0))
    per = _elements(seq, key).groupBy(key).agg(
        F.min_by(v, F.col("pos")).alias("_head"), F.sum(v).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    bal = per.where(F.col("_head") == F.col("_sum") - F.col("_head"))
    return bal.agg(F.min_by("_n", key).cast("bigint").alias("length"))


def _side_lists(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.where(F.col("pos").isNotNull())


def seq_zip(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """Pairs of the xs and ys elements at equal positions, up to the shorter."""
    pos = position_within(_side_lists(pairs, key), [key, "side"], ["pos"], name="idx")
    xs = pos.where(F.col("side") == "xs").select(key, "idx", F.col("value").alias("x"))
    ys = pos.where(F.col("side") == "ys").select(key, "idx", F.col("value").alias("y"))
    return xs.join(ys, [key, "idx"]).select(key, F.col("idx").cast("int").alias("idx"), "x", "y")


def seq_append(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """All of xs, then all of ys, renumbered."""
    tagged = _side_lists(pairs, key).where(F.col("side").isin("xs", "ys")) \
        .withColumn("_side", F.when(F.col("side") == "xs", 0).otherwise(1))
    pos = position_within(tagged, [key], ["_side", "pos"], name="idx")
    return pos.select(key, F.col("idx").cast("int").alias("idx"), "value")


def seq_repeat(seq: DataFrame, times: int = 2, key: str = "list_id") -> DataFrame:
    """Each element `times` times, side by side."""
    pos = seq_positions(seq, key, "_k")
    return pos.select(key, "_k", "value", F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias("_c")) \
        .select(key, (F.col("_k") * times + F.col("_c")).cast("int").alias("idx"), "value")


def seq_flatten(seq: DataFrame, key: str = "list_id") -> DataFrame:
    """All elements in (key, pos) order as one sequence numbered from 0."""
    pos = position_within(_elements(seq, key), [], [key, "pos"], name="idx")
    return pos.select(F.col("idx").cast("bigint").alias("idx"), key, "value")


RANGE_CHUNK = 65536


def seq_range(seq: DataFrame, key: str = "list_id") -> DataFrame:
    """Every integer from the list's first to its last value, inclusive.

    A wide range is first cut into chunks of `RANGE_CHUNK` values, which are
    spread over tasks before they are expanded, so one list never expands
    inside a single task.
    """
    ends = _elements(seq, key).groupBy(key).agg(F.min_by("value", "pos").alias("a"),
                                                F.max_by("value", "pos").alias("b"))
    ok = ends.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") <= F.col("b")))
    chunks = ok.select(key, "a", "b", F.explode(F.sequence(
        F.lit(0).cast("bigint"), ((F.col("b") - F.col("a")) / RANGE_CHUNK).cast("bigint"))).alias("_c"))
    spread = chunks.repartition(key, "_c")
    lo = F.col("a") + F.col("_c") * RANGE_CHUNK
    hi = F.least(F.col("b"), lo + RANGE_CHUNK - 1)
    vals = spread.select(key, "a", F.explode(F.sequence(lo, hi)).alias("value"))
    return vals.select(key, (F.col("value") - F.col("a")).cast("int").alias("idx"), "value")


def seq_fold_left(seq: DataFrame, f: Callable[[Column, Column], Column], init: int,
                  key: str = "list_id") -> DataFrame:
    """General ordered left fold `f(acc, x)` over each list's defined values.
    Each list's values are gathered into one array, so a list must fit in a
    row; for steps of the form `acc + g(x)` or `acc - g(x)` use
    `seq_fold_linear`, which has no such limit."""
    vals = _elements(seq, key).where(F.col("value").isNotNull())
    lists = vals.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("_l"))
    folded = lists.select(key, F.aggregate("_l", F.lit(init).cast("bigint"), lambda acc, e: f(acc, e["value"]))
                          .alias("result"))
    return _keys(seq, key).join(folded, key, "left") \
        .select(key, F.coalesce("result", F.lit(init).cast("bigint")).alias("result"))


def seq_fold_right(seq: DataFrame, f: Callable[[Column, Column], Column], init: int,
                   key: str = "list_id") -> DataFrame:
    """General ordered right fold `f(x, acc)`, from the last value to the
    first; the same one-row-per-list limit as `seq_fold_left`."""
    vals = _elements(seq, key).where(F.col("value").isNotNull())
    lists = vals.groupBy(key).agg(F.reverse(F.array_sort(F.collect_list(F.struct("pos", "value")))).alias("_l"))
    folded = lists.select(key, F.aggregate("_l", F.lit(init).cast("bigint"), lambda acc, e: f(e["value"], acc))
                          .alias("result"))
    return _keys(seq, key).join(folded, key, "left") \
        .select(key, F.coalesce("result", F.lit(init).cast("bigint")).alias("result"))


def seq_fold_linear(seq: DataFrame, init: int, sign: int, g: Callable[[Column], Column] = lambda c: c,
                    from_right: bool = False, key: str = "list_id") -> DataFrame:
    """Ordered fold whose step is linear in the accumulator, computed without
    gathering a list.

    Left fold (`from_right=False`): acc = sign * acc + g(x) in pos order,
    e.g. `acc - x` is sign 1 with g(x) = -x.  Right fold: acc = g(x) + sign *
    acc from the last value to the first, e.g. `x - acc` is sign -1.
    With sign 1 the result is init plus the sum of g(x).  With sign -1 each
    term's sign alternates with its distance from the end of the fold, so
    the result follows from each value's position and the list's length.
    """
    vals = _elements(seq, key).where(F.col("value").isNotNull())
    if sign == 1:
        tot = vals.groupBy(key).agg(F.sum(g(F.col("value"))).alias("_s"))
        res = F.lit(init) + F.coalesce("_s", F.lit(0))
    elif sign == -1:
        pos = position_within(vals, [key], ["pos"], name="_i")
        # a left fold ends at the last value and a right fold at the first, so
        # the term of value i is negated once per step taken after it
        per = pos.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(F.col("_i") % 2 == 0, g(F.col("value"))).otherwise(-g(F.col("value")))).alias("_alt"))
        n = F.col("_n")
        steps_after_first = n - 1
        if from_right:
            alt = F.col("_alt")
        else:
            alt = F.when(steps_after_first % 2 == 0, F.col("_alt")).otherwise(-F.col("_alt"))
        tot = per.select(key, n.alias("_n"), alt.alias("_s"))
        res = F.when(F.col("_n").isNull(), F.lit(init)) \
            .otherwise(F.when(F.col("_n") % 2 == 0, F.lit(init)).otherwise(F.lit(-init)) + F.col("_s"))
    else:
        raise ValueError("sign must be 1 or -1")
    return _keys(seq, key).join(tot, key, "left").select(key, res.cast("bigint").alias("result"))
