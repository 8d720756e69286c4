"""Jobs: each function takes a SparkSession and the folder holding the stored
tables, reads what it needs and returns the query's lazy DataFrame.

Many jobs have a DuckDB SQL statement beside them (`<job>.sql` in this
folder) that states the same result over the same tables; the test-suite
compares the two.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str | None:
    """The SQL statement stating what job `name` returns, if there is one."""
    f = resources.files(__package__) / f"{name}.sql"
    return f.read_text() if f.is_file() else None


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


JOB_MODULES = ("commits", "lineage", "logs", "text", "sequences", "windows",
               "streams", "reports", "history")


def find_job(name: str):
    """The job function called `name` in one of the job modules."""
    from importlib import import_module
    for mod in JOB_MODULES:
        try:
            m = import_module(f"{__package__}.{mod}")
        except ModuleNotFoundError:
            continue
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(name)
