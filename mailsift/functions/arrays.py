"""Helpers for embedding arrays of model parameters in column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values: Iterable[float]) -> Column:
    """Build a constant ``array<double>`` column. ``values`` must not be empty.

    The values are sent to the JVM as a single string and parsed once during query planning,
    whereas ``lit`` would make one Py4J call per element.
    """
    serialized = ",".join(repr(float(value)) for value in values)
    return F.split(F.lit(serialized), ",").cast("array<double>")


def sum_weights_at(
    indices: Column | str, weights: Iterable[float], start: float = 0.0
) -> Column:
    """Return ``start`` plus the sum of the weights at ``indices``, including repeated indices."""
    weight_array = double_array(weights)
    return F.aggregate(
        indices, F.lit(start), lambda acc, index: acc + F.get(weight_array, index)
    )
