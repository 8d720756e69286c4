"""Read facts off a DataFrame's physical plan."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

__all__ = ["physical_plan", "has_cartesian_product", "python_operators", "scan_read_schemas",
           "pushed_filters", "shuffle_count"]


def physical_plan(df: DataFrame) -> str:
    """The executed plan as text (the final plan when adaptive execution ran)."""
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df: DataFrame) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def has_cartesian_product(df: DataFrame) -> bool:
    plan = physical_plan(df)
    return "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan


def python_operators(df: DataFrame) -> list[str]:
    """Plan nodes that evaluate Python code (UDFs, pandas functions)."""
    plan = physical_plan(df)
    names = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonMapInArrow",
             "MapInArrow", "FlatMapGroupsInPandasWithState")
    return [n for n in names if n in plan]


def scan_read_schemas(df: DataFrame) -> list[str]:
    """The `ReadSchema` of every file scan: the columns actually read."""
    return re.findall(r"ReadSchema: (struct<.*?>)\n", _formatted(df) + "\n")


def pushed_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PushedFilters: \[(.*?)\]", _formatted(df))


def shuffle_count(df: DataFrame) -> int:
    """Shuffle exchanges in the plan before adaptive re-planning."""
    return _formatted(df).count("Exchange hashpartitioning") + _formatted(df).count("Exchange rangepartitioning")
