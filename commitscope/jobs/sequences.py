"""Jobs over the stored integer lists (`number_lists`, `grade_lists`,
`paired_lists`), with the default parameters of each list operator."""

from __future__ import annotations

from commitscope.operators import sequences as ops
from commitscope.sources.tables import read_table


def _numbers(spark, root):
    return read_table(spark, root, "number_lists")


def seq_sum(spark, root):
    return ops.seq_sum(_numbers(spark, root))


def seq_max(spark, root):
    return ops.seq_max(_numbers(spark, root))


def seq_first_n(spark, root, n: int = 10):
    return ops.seq_first_n(_numbers(spark, root), n)


def seq_last(spark, root):
    return ops.seq_last(_numbers(spark, root))


def seq_first_match(spark, root, n: int = 4):
    return ops.seq_first_match(_numbers(spark, root), n)


def seq_head_sum(spark, root):
    return ops.seq_head_sum(_numbers(spark, root), 25, 10)


def seq_head_average(spark, root):
    return ops.seq_head_average(_numbers(spark, root), 2, 5)


def seq_filter(spark, root):
    return ops.seq_filter(_numbers(spark, root))


def seq_filter_stride(spark, root):
    return ops.seq_filter_stride(_numbers(spark, root))


def seq_map(spark, root):
    return ops.seq_map(_numbers(spark, root))


def seq_forall(spark, root):
    return ops.seq_forall(_numbers(spark, root))


def count_passing_groups(spark, root):
    return ops.count_passing_groups(read_table(spark, root, "grade_lists"))


def first_balanced_group(spark, root):
    return ops.first_balanced_group(_numbers(spark, root))


def seq_zip(spark, root):
    return ops.seq_zip(read_table(spark, root, "paired_lists"))


def seq_append(spark, root):
    return ops.seq_append(read_table(spark, root, "paired_lists"))


def seq_repeat(spark, root):
    return ops.seq_repeat(_numbers(spark, root))


def seq_flatten(spark, root):
    return ops.seq_flatten(_numbers(spark, root))


def seq_range(spark, root):
    return ops.seq_range(_numbers(spark, root))


def seq_fold_left(spark, root):
    """Left fold from -8 with acc - x, in pos order."""
    return ops.seq_fold_linear(_numbers(spark, root), init=-8, sign=1, g=lambda x: -x)


def seq_fold_right(spark, root):
    """Right fold from -8 with x - acc, from the last value to the first."""
    return ops.seq_fold_linear(_numbers(spark, root), init=-8, sign=-1, from_right=True)
