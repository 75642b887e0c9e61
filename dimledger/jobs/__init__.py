"""Jobs for a warehouse with person and account dimensions and a payments fact table.

Every job takes a SparkSession and the input table directory (see ``sources.catalog``) and returns a
DataFrame. Jobs that write also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Input tables are never modified.

Where a job's result can be expressed in plain SQL, ``sql/<job>.sql`` holds a DuckDB reference
query, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_MODULES = (
    "first_loads",
    "merges",
    "classic_merges",
    "backlogs",
    "histories",
    "maintenance",
    "runs",
    "checks",
    "monitoring",
    "reading",
    "payments",
    "streams",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_expected_sql(name: str) -> str | None:
    """Return the DuckDB reference query for job ``name``, or None if it has none."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
