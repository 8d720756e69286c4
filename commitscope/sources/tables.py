"""Stored tables, one Parquet dataset per table name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("repo_commits", "commit_feed", "commit_geo", "access_log", "error_log",
          "book_lines", "number_lists", "grade_lists", "paired_lists")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root`.  A missing table is an error."""
    return spark.read.parquet(table_path(root, name))


def with_stored_order(df: DataFrame, name: str = "_stored") -> DataFrame:
    """Add the stored row order as a sortable struct (file path, row index in
    the file).  Must be applied directly on a Parquet scan."""
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))
