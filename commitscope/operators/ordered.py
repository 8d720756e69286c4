"""Order-dependent values per group without putting a whole group in one task.

Positions, running totals, the previous row and the next matching row are all
defined along an order within a key.  A window partitioned by the key alone
sends a hot key (one list, one developer, one extension) to a single task.
These helpers instead cut the data into range slices of (key, order), compute
each value inside (slice, key), and correct it with a small table that holds
one row per (slice, key): the slice's count, sum, first or last row.  That
table has about as many rows as there are keys plus slices, so it is joined
by a shuffle like any other table.

The sliced frame is checkpointed to the shared checkpoint folder, so the
per-slice values and the correction table see the same slice boundaries even
if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.session import checkpoint_root

SLICE = "_slice"


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in _names(order)]


def slice_by_range(df: DataFrame, keys, order, slices: int | None = None) -> DataFrame:
    """Range-partition by (keys, order), tag each row with its slice number and
    materialise the result in the checkpoint folder."""
    spark = df.sparkSession
    checkpoint_root(spark)
    sort = [F.col(k) for k in _names(keys)] + _order_cols(order)
    # without an explicit count, adaptive execution merges adjacent small
    # range partitions, which keeps slices contiguous and in order
    ranged = df.repartitionByRange(slices, *sort) if slices else df.repartitionByRange(*sort)
    return ranged.withColumn(SLICE, F.spark_partition_id()).checkpoint()


def _join_back(local: DataFrame, table: DataFrame, keys) -> DataFrame:
    cond = [local[SLICE] == table[SLICE]] + [local[k].eqNullSafe(table[k]) for k in keys]
    cols = [local[c] for c in local.columns] + [table[c] for c in table.columns
                                                  if c not in keys and c != SLICE]
    return local.join(table, cond, "inner").select(*cols)


def position_within(df: DataFrame, keys, order, name: str = "idx",
                    running_sums: dict | None = None, slices: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in `order` within `keys`.

    `running_sums` maps output names to columns; each gets the inclusive
    running sum along the same order.  With no keys the position is global.
    The order must be total within a key for the positions to be stable.
    """
    keys = _names(keys)
    running_sums = running_sums or {}
    base = df
    for out, expr in running_sums.items():
        base = base.withColumn(f"_v_{out}", F.coalesce(expr.cast("bigint"), F.lit(0)))
    sliced = slice_by_range(base, keys, order, slices)
    w = Window.partitionBy(SLICE, *keys).orderBy(*_order_cols(order))
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_pos", F.row_number().over(w) - 1)
    for out in running_sums:
        local = local.withColumn(f"_run_{out}", F.sum(f"_v_{out}").over(wr))
    totals = sliced.groupBy(SLICE, *keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{o}").alias(f"_t_{o}") for o in running_sums])
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(SLICE) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        SLICE, *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in running_sums])
    out = _join_back(local, offsets, keys).withColumn(name, F.col("_off") + F.col("_pos"))
    for o in running_sums:
        out = out.withColumn(o, F.col(f"_off_{o}") + F.col(f"_run_{o}"))
    drop = [SLICE, "_pos", "_off"] + [f"{p}_{o}" for o in running_sums for p in ("_v", "_run", "_off")]
    return out.drop(*drop)


def previous_within(df: DataFrame, keys, order, value: str, name: str,
                    slices: int | None = None) -> DataFrame:
    """Add `name`: the `value` of the previous row in `order` within `keys`
    (NULL for the first row of a key)."""
    keys = _names(keys)
    order_cols = _order_cols(order)
    sliced = slice_by_range(df, keys, order, slices)
    w = Window.partitionBy(SLICE, *keys).orderBy(*order_cols)
    local = sliced.withColumn("_lag", F.lag(value).over(w)) \
        .withColumn("_first", F.row_number().over(w) == 1)
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                            F.col(value).alias("_val"))
    last = sliced.groupBy(SLICE, *keys).agg(F.max(order_struct).alias("_last"))
    prev = last.select(SLICE, *keys, F.lag(F.col("_last._val")).over(
        Window.partitionBy(*keys).orderBy(SLICE)).alias("_prev_slice"))
    out = _join_back(local, prev, keys)
    return out.withColumn(name, F.when(F.col("_first"), F.col("_prev_slice")).otherwise(F.col("_lag"))) \
        .drop(SLICE, "_lag", "_first", "_prev_slice")


def next_match_within(df: DataFrame, keys, order, match: Column, value: Column, name: str,
                      slices: int | None = None) -> DataFrame:
    """Add `name`: `value` of the first later row (strictly after, in `order`)
    within `keys` for which `match` holds; NULL if there is none."""
    keys = _names(keys)
    order_cols = _order_cols(order)
    cand = F.when(match, F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                                  value.alias("_val")))
    base = df.withColumn("_cand", cand)
    sliced = slice_by_range(base, keys, order, slices)
    after = Window.partitionBy(SLICE, *keys).orderBy(*order_cols) \
        .rowsBetween(1, Window.unboundedFollowing)
    local = sliced.withColumn("_next_local", F.min("_cand").over(after))
    firsts = sliced.groupBy(SLICE, *keys).agg(F.min("_cand").alias("_first_cand"))
    later = firsts.select(SLICE, *keys, F.min("_first_cand").over(
        Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(1, Window.unboundedFollowing)
    ).alias("_next_slice"))
    out = _join_back(local, later, keys)
    return out.withColumn(name, F.coalesce(F.col("_next_local._val"), F.col("_next_slice._val"))) \
        .drop(SLICE, "_cand", "_next_local", "_next_slice")
