"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mailsift.queries import (
    feedback,
    hashed,
    insights,
    model_files,
    model_steps,
    quality,
    streams,
    text_steps,
    validation,
    variants,
    word,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    word,
    hashed,
    model_files,
    feedback,
    validation,
    quality,
    insights,
    variants,
    streams,
    text_steps,
    model_steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
