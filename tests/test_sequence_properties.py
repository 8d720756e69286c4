"""The list operators agree with plain Python over random lists, including
empty lists, NULL elements, negative values and one long list."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commitscope.operators import sequences as sq

values = st.one_of(st.none(), st.integers(-60, 60))
lists = st.dictionaries(st.integers(0, 40), st.lists(values, max_size=25), min_size=1, max_size=8)


def frame(spark, data):
    rows = []
    for key, vals in data.items():
        if not vals:
            rows.append((key, None, None))
        for i, v in enumerate(vals):
            rows.append((key, 7 * i - 3, v))
    return spark.createDataFrame(rows, "list_id long, pos long, value long").repartition(3)


def defined(vals):
    return [v for v in vals if v is not None]


def fold_left(vals, init=-8):
    for x in defined(vals):
        init = init - x
    return init


def fold_right(vals, init=-8):
    for x in reversed(defined(vals)):
        init = x - init
    return init


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lists)
def test_list_operators_match_python(spark, data):
    df = frame(spark, data)
    assert dict(sq.seq_sum(df).collect()) == {k: sum(defined(v)) for k, v in data.items()}
    assert dict(sq.seq_max(df).collect()) == {k: max(defined(v), default=-2147483648) for k, v in data.items()}
    assert dict(sq.seq_last(df).collect()) == {k: (v[-1] if v else None) for k, v in data.items()}
    assert dict(sq.seq_first_match(df, 4).collect()) == {
        k: next((x for x in defined(v) if x % 4 == 0), None) for k, v in data.items()}
    assert dict(sq.seq_head_sum(df, 25, 10).collect()) == {
        k: sum([x for x in defined(v) if x > 25][:10]) for k, v in data.items()}
    heads = {k: [x for x in defined(v) if x > 2][:5] for k, v in data.items()}
    assert dict(sq.seq_head_average(df, 2, 5).collect()) == {
        k: (int(sum(h) / len(h)) if h else 0) for k, h in heads.items()}
    assert dict(sq.seq_forall(df).collect()) == {k: all(x % 2 == 0 for x in defined(v)) for k, v in data.items()}
    assert sorted(tuple(r) for r in sq.seq_filter(df).collect()) == sorted(
        (k, i, x) for k, v in data.items() for i, x in enumerate([x for x in defined(v) if x % 2 == 0]))
    assert sorted(tuple(r) for r in sq.seq_repeat(df).collect()) == sorted(
        (k, 2 * i + c, x) for k, v in data.items() for i, x in enumerate(v) for c in (0, 1))
    flat = [(k, x) for k in sorted(data) for x in data[k]]
    assert sorted(tuple(r) for r in sq.seq_flatten(df).collect()) == [(i, k, x) for i, (k, x) in enumerate(flat)]
    assert dict(sq.seq_fold_linear(df, -8, 1, g=lambda c: -c).collect()) == {k: fold_left(v) for k, v in data.items()}
    assert dict(sq.seq_fold_linear(df, -8, -1, from_right=True).collect()) == {
        k: fold_right(v) for k, v in data.items()}
    ranges = sorted(tuple(r) for r in sq.seq_range(df).collect())
    want = sorted((k, x - v[0], x) for k, v in data.items() if v and v[0] is not None and v[-1] is not None
                  for x in range(v[0], v[-1] + 1))
    assert ranges == want
