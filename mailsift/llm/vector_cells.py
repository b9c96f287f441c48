"""The top level of a cover tree over a table of vectors: cells with a centre and a radius.

Centres are chosen from a bounded sample by farthest-point sampling, and each vector is assigned to
the nearest one. Radii are computed over all vectors, so the sample affects pruning efficiency but
never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import sizes_to_offsets, flatten_list_column, build_list_column
from mailsift.llm.cover_tree import ROUNDING_TOLERANCE
from mailsift.sources.scratch import stage

MAX_CELLS = 2048
SAMPLE_PER_CELL = 16

_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class CellIndex:
    """``vectors`` with their assigned ``cell``, and each cell's centre, radius and vector count."""

    vectors: DataFrame
    centres: Broadcast[np.ndarray]
    radii: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, row_count: int, num_cells: int) -> CellIndex:
        """Partition the ``row_count`` materialized ``vectors`` into at most ``num_cells`` cells."""
        sc = vectors.sparkSession.sparkContext
        num_cells = min(num_cells, MAX_CELLS)
        if num_cells < 2:
            single_cell_df = vectors.withColumn("cell", F.lit(0))
            origin = np.zeros((1, 0))
            return cls(
                single_cell_df,
                sc.broadcast(origin),
                np.array([np.inf]),
                np.array([row_count]),
            )
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(num_cells * SAMPLE_PER_CELL)
            .toArrow()
        )
        centres = sc.broadcast(
            _sample_farthest_points(
                to_padded_matrix(sample["vector"]).astype(float), num_cells
            )
        )

        def assign_nearest_cell(
            _: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
        ) -> dict:
            cell = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            distance = np.linalg.norm(points - centres[cell], axis=1)
            return {"cell": cell.astype(np.int32), "distance": distance}

        assigned_df = stage(
            _with(vectors, centres, assign_nearest_cell, "cell int, distance double"),
            "cells",
        )
        radii = np.zeros(len(centres.value))
        sizes = np.zeros(len(centres.value), np.int64)
        for cell, *cell_stats in (
            assigned_df.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
        ):
            radii[cell], sizes[cell] = cell_stats
        return cls(assigned_df.drop("distance"), centres, radii, sizes)

    def with_best(self, queries: DataFrame) -> DataFrame:
        """Add ``best``, the cell whose centre has the highest inner product with each query."""
        if len(self.sizes) == 1:
            return queries.withColumn("best", F.lit(0))

        def find_best_cell(
            _: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
        ) -> dict:
            return {"best": (points @ centres.T).argmax(axis=1).astype(np.int32)}

        return stage(
            _with(queries, self.centres, find_best_cell, "best int"), "queries"
        )

    def with_hopeful(self, queries: DataFrame) -> DataFrame:
        """Add ``cells``: candidates other than ``best`` whose score upper bound reaches ``least``."""
        radii = self.radii

        def find_candidate_cells(
            batch: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
        ) -> dict:
            padded_radii = radii + ROUNDING_TOLERANCE * (
                radii + np.linalg.norm(centres, axis=1)
            )
            upper_bounds = points @ centres.T + np.outer(
                np.linalg.norm(points, axis=1), padded_radii
            )
            is_candidate = (
                upper_bounds >= batch["least"].fill_null(-np.inf).to_numpy()[:, None]
            )
            is_candidate[np.arange(len(batch)), batch["best"].to_numpy()] = False
            cells = np.nonzero(is_candidate)[1].astype(np.int32)
            return {
                "cells": build_list_column(
                    cells, sizes_to_offsets(is_candidate.sum(axis=1))
                )
            }

        return stage(
            _with(queries, self.centres, find_candidate_cells, "cells array<int>"),
            "queries",
        )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack vectors as rows with at least ``min_width`` columns, right-padding with zeros."""
    values, offsets = flatten_list_column(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _sample_farthest_points(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Greedily pick the point farthest from all chosen centres, for coverage and separation."""
    centres = []
    distances = np.full(len(points), np.inf)
    while len(centres) < max_centres and distances.max() > 0:
        centres.append(points[distances.argmax()])
        distances = np.minimum(distances, ((points - centres[-1]) ** 2).sum(axis=1))
    return np.array(centres)


def _with(
    df: DataFrame,
    centres: Broadcast[np.ndarray],
    compute_columns: Callable[..., dict],
    added_schema: str,
) -> DataFrame:
    """Append the columns returned by ``compute_columns(batch, points, centres)`` to each batch."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch[start : start + _ROWS_PER_BATCH]
                points = to_padded_matrix(
                    chunk["vector"], centres.value.shape[1]
                ).astype(float)
                padding = ((0, 0), (0, points.shape[1] - centres.value.shape[1]))
                for name, column in compute_columns(
                    chunk, points, np.pad(centres.value, padding)
                ).items():
                    chunk = chunk.append_column(name, column)
                yield chunk

    return df.mapInArrow(
        append_columns, f"{df.schema.toNullable().toDDL()}, {added_schema}"
    )
