"""Queries keyed by name, with their reference SQL where available."""

from __future__ import annotations

import importlib

from mailsift.queries.catalog import all_queries

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
