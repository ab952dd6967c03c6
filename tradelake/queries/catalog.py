"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradelake.queries import (
    book,
    cleaning,
    compliance,
    history,
    loading,
    monitoring,
    runs,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        runs,
        loading,
        cleaning,
        monitoring,
        history,
        compliance,
        book,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
