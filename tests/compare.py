"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from commitscope.sources.tables import TABLES


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [tuple(r) for r in rel.fetchall()], rel.columns


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _epoch_micros(df):
    """Timestamps as epoch microseconds, computed in Spark, so the rows do not
    depend on the session or Python time zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols), {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}


def spark_rows(df):
    flat, ts_cols = _epoch_micros(df)
    idx = [i for i, c in enumerate(flat.columns) if c in ts_cols]
    out = []
    for r in flat.collect():
        vals = [norm(x) for x in r]
        for i in idx:
            if r[i] is not None:
                vals[i] = ("ts", r[i])
        out.append(tuple(vals))
    return out


def duck_rows(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def assert_same(df, root: str, sql: str, ordered: bool = False):
    got = spark_rows(df)
    want_raw, cols = duck(root, sql)
    want = duck_rows(want_raw)
    assert list(df.columns) == list(cols), (df.columns, cols)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; extra {extra}; missing {missing}")
