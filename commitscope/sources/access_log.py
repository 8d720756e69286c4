"""Web-server access logs in Common Log Format.

A line is split on single spaces and fields are taken by position, so a
short line keeps shifted values and is flagged `malformed`.  Every field is
an expression over the line; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def field(n: int, line: str = "line") -> Column:
    """Field `n` (1-based) of the line split on single spaces; NULL if missing."""
    return F.get(F.split(F.col(line), " ", -1), n - 1)


def raw_fields(df: DataFrame) -> DataFrame:
    """The six text fields: client, time (without `[`), method (without the
    opening quote), path, status and size."""
    return df.select(
        "*",
        field(1).alias("client"), F.regexp_replace(field(4), r"^\[", "").alias("time"),
        F.regexp_replace(field(6), '^"', "").alias("method"), field(7).alias("path"),
        field(9).alias("status"), field(10).alias("size"))


def _digits(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def parse_access_log(df: DataFrame) -> DataFrame:
    """Typed access-log rows: text fields, UTC `ts`, `status_code`, `bytes`
    and the `malformed` flag."""
    parts = F.split(F.col("line"), " ", -1)
    f4, f5, f6, f8 = F.get(parts, 3), F.get(parts, 4), F.get(parts, 5), F.get(parts, 7)
    stamp = F.concat(F.regexp_replace(f4, r"^\[", ""), F.lit(" "), F.regexp_replace(f5, r"\]$", ""))
    malformed = ~((F.size(parts) == 10) & f4.startswith("[") & f6.startswith('"') & f8.endswith('"'))
    out = raw_fields(df)
    return out.select(
        "log_file", "line_no", "client", "time", "method", "path", "status", "size",
        F.try_to_timestamp(stamp, F.lit(TIME_FORMAT)).alias("ts"),
        _digits(F.col("status")).alias("status_code"), _digits(F.col("size")).alias("bytes"),
        F.coalesce(malformed, F.lit(True)).alias("malformed"))


CSV_FIELDS = ("client", "time", "method", "path", "status", "size")


def write_access_log_csv(df: DataFrame, path: str) -> None:
    """Write the six text fields, double quotes removed and missing fields
    empty, as header-less CSV in (log_file, line_no) order.  A field holding
    a comma is quoted."""
    fields = raw_fields(df).orderBy("log_file", "line_no").select(
        *[F.coalesce(F.replace(F.col(c), F.lit('"'), F.lit("")), F.lit("")).alias(c) for c in CSV_FIELDS])
    fields.write.mode("error").option("header", False).option("emptyValue", "") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_access_log_csv(spark, path: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in CSV_FIELDS)
    df = spark.read.schema(schema).option("header", False) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_FIELDS])


def read_log_files(spark, path: str, glob: str | None = None) -> DataFrame:
    """Log files under `path` as (log_file, line_no, line) rows, the shape
    the log queries take; `log_file` is the file's name."""
    from commitscope.sources.text import read_text_files
    return read_text_files(spark, path, glob).select(F.col("file_name").alias("log_file"), "line_no", "line")
