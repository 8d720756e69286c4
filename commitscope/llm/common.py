"""Helpers shared by the text operators: folds, bounded samples and work on batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts handed to a function at a time; bounds what one call holds in memory.
TEXTS_PER_CALL = 256


def fold(key: str | Column, folds: int) -> Column:
    """Fold number of a row from the CRC-32 of its key as text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About `per_class` rows of each value of `label`, or all where there are fewer.

    Rows are chosen by a hash of `key`, so the same table gives the same
    sample.  Rows with a null label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    share = None
    for value, n in known.groupBy(label).count().collect():
        hit = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / n)))
        share = hit if share is None else F.coalesce(share, hit)
    if share is None:
        return known
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    return known.where(draw < share)


def map_texts(df: DataFrame, text: str, keep: list[str], fields: str,
              make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Columns `keep` of `df` and the columns `fields` (a DDL string) computed from its texts.

    `make` runs once per task and returns a function from a list of texts
    (null as None) to one list or array per field.
    """
    plain = df.select(*keep, F.col(text).alias("_text"))
    extra = StructType.fromDDL(fields)
    schema = StructType(plain.schema.fields[:-1] + extra.fields)
    types = [f.type for f in to_arrow_schema(extra)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(at, TEXTS_PER_CALL)
                made = work(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.array(v, t) for v, t in zip(made, types, strict=True)],
                    names=[f.name for f in schema.fields])

    return plain.mapInArrow(run, schema)
