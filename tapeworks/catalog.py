"""The named queries: functions of a session and a data folder, found in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("operators", "monitoring", "analytics", "models", "jobs", "streaming")


def discover_queries() -> dict[str, Query]:
    modules = (
        importlib.import_module(f"tapeworks.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def load_equivalent_sql(query: Query) -> str | None:
    """The query restated as plain DuckDB SQL over the landed tables, if it has such a file beside it."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
