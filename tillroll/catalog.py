"""Catalog of named queries: all public functions in the library that take ``(spark, data_dir)``.

Queries that persist tables also accept a ``folder`` to write them to. Rerunning with the same
folder overwrites the tables, except that incremental loads and streams resume from them. Without
a folder, a query starts with empty state in scratch storage.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll import jobs, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all named queries, sorted by name."""
    queries = {}
    for package in jobs, plans, streaming:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_query)
            )
    return dict(sorted(queries.items()))


def get_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def is_stateful(query: Query) -> bool:
    """Return whether the query accepts a ``folder`` for persisting tables."""
    return "folder" in inspect.signature(query).parameters


def is_streaming(query: Query) -> bool:
    """Return whether the query reads a streaming source and can therefore run indefinitely."""
    return query.__module__.startswith(streaming.__name__)


def expected_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL stored next to the query's module.

    Return None if there is no such file, as for results that cannot be expressed in SQL.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = list(inspect.signature(member).parameters)
    return parameters in (["spark", "data_dir"], ["spark", "data_dir", "folder"])
