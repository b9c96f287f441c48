"""Exact top-k search by inner product, with cover trees across tasks and within each.

The data is partitioned into cells (see ``vector_cells``). A query probes its best cell first, and
then only the cells whose radius allows a score at least as high as its current k-th. A cell's
vectors and queries are hash-partitioned by id into blocks of bounded size, so duplicate vectors
cannot cause skew. Each (query block, data block) pair is a tile, indexed and searched in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm.cover_tree import OVERFLOW, CoverTree, DualTreeSearch
from mailsift.llm.vector_cells import CellIndex, to_padded_matrix
from mailsift.operators.lookup import Lookup, TableSize
from mailsift.operators.ordering import top_n_per_group
from mailsift.shipping import ship_package
from mailsift.sources.scratch import stage
from mailsift.sources.tables import create_small_df

# Far beyond any scaled 32-bit float. Above it, the bounds would overflow a double.
_GREATEST_COMPONENT = 2.0**200
_CELLS_PER_BLOCK = 4
_TILES_PER_TASK = 64
_SCORES = "query_id bigint, vec_id bigint, score bigint"
_TILE = ("cell", "query_block", "data_block")


def quantized(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, or null if it is not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        floored = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    query_block_rows: int = 4096,
    data_block_rows: int = 8192,
    leaf_size: int = 32,
) -> DataFrame:
    """Return up to ``k`` top-scoring data rows per query: query_id, rank (from 1), vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as integers or doubles.
    Scores are exact, and ties go to the smaller ``vec_id``. The job fails only if a score to be
    returned does not fit 64 bits, or if a component's magnitude exceeds 2**200.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored, and if
    either table is empty, so is the result.
    """
    if min(k, query_block_rows, data_block_rows, leaf_size) < 1:
        raise InputError("k and the sizes of blocks and leaves must be positive")
    ship_package(data.sparkSession)
    data = _stage_valid_vectors(data)
    row_count = data.count()
    cells = CellIndex.of(
        data, row_count, _CELLS_PER_BLOCK * (row_count // data_block_rows)
    )

    def search(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        query_ids, data_ids, scores = (np.zeros(0, np.int64),) * 3
        if query_block.num_rows and data_block.num_rows:
            query_ids, data_ids, scores = _search_tile(
                query_block, data_block, k, skip_own_id, leaf_size
            )
        return pa.table({"query_id": query_ids, "vec_id": data_ids, "score": scores})

    def find_candidates(query_df: DataFrame, cell: Column) -> DataFrame:
        visits = query_df.select("vec_id", "vector", cell.alias("cell"))
        query_groups, data_groups = _tiles(
            visits, cells, query_block_rows, data_block_rows
        )
        return query_groups.cogroup(data_groups).applyInArrow(search, _SCORES)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)

    queries = cells.with_best(_stage_valid_vectors(queries))
    top_k = select_top_k(find_candidates(queries, F.col("best")))
    if len(cells.sizes) > 1:
        top_k = stage(top_k, "first-results")
        kth_scores = top_k.filter(F.col("place") == k).selectExpr(
            "query_id vec_id", "double(score) least"
        )
        second_pass_queries = cells.with_hopeful(
            queries.join(kth_scores, "vec_id", "left")
        )
        top_k = select_top_k(
            top_k.drop("place").union(
                find_candidates(second_pass_queries, F.explode("cells"))
            )
        )
    error_message = F.format_string(
        "the score of %d with %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.abs("score") < OVERFLOW, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return top_k.select(
        "query_id", F.col("place").alias("rank"), "vec_id", score.alias("score")
    )


def _stage_valid_vectors(rows: DataFrame) -> DataFrame:
    is_floating = dict(rows.dtypes)["vector"] in ("array<double>", "array<float>")
    vector_type = "array<double>" if is_floating else "array<bigint>"
    rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast(vector_type)
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    in_range = F.forall(
        "vector", lambda x: F.abs(x.cast("double")) <= _GREATEST_COMPONENT
    )
    range_error = F.raise_error(
        F.format_string("vector %d is too large to be searched", "vec_id")
    )
    vector = F.max(F.when(in_range, F.col("vector")).otherwise(range_error)).alias(
        "vector"
    )
    return stage(valid_rows.groupBy("vec_id").agg(vector), "vectors")


def _tiles(
    visits: DataFrame, cells: CellIndex, query_block_rows: int, data_block_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Group the queries and the data vectors by tile. Cells with no queries are not shuffled."""
    spark = visits.sparkSession
    block_counts = [
        (
            cell,
            math.ceil(count / query_block_rows),
            math.ceil(cells.sizes[cell] / data_block_rows),
        )
        for cell, count in visits.groupBy("cell").count().collect()
        if cells.sizes[cell]
    ]
    num_tiles = sum(
        query_blocks * data_blocks for _, query_blocks, data_blocks in block_counts
    )
    num_partitions = max(
        num_tiles // _TILES_PER_TASK,
        min(num_tiles, 4 * spark.sparkContext.defaultParallelism),
        1,
    )

    def group_by_tile(
        rows: DataFrame, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        block_counts_df = create_small_df(
            spark, block_counts, "cell int, query_blocks int, data_blocks int"
        )
        return (
            Lookup(block_counts_df, ["cell"], TableSize(len(block_counts)))
            .matching(rows)
            .withColumn(
                hashed_col, F.pmod(F.xxhash64("vec_id"), f"{hashed_col}s").cast("int")
            )
            .withColumn(
                replicated_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replicated_col}s") - 1)),
            )
            .select(*_TILE, "vec_id", "vector")
            .repartition(num_partitions, *_TILE)
            .groupBy(*_TILE)
        )

    query_groups = group_by_tile(visits, "query_block", "data_block")
    return query_groups, group_by_tile(cells.vectors, "data_block", "query_block")


def _search_tile(
    queries: pa.Table, data: pa.Table, k: int, skip_own_id: bool, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    self_idx = np.searchsorted(data_ids, query_ids)
    excluded_idx = np.where(
        skip_own_id & (data_ids.take(self_idx, mode="clip") == query_ids), self_idx, -1
    )
    data_matrix = to_padded_matrix(
        data["vector"], to_padded_matrix(queries["vector"]).shape[1]
    )
    query_matrix = to_padded_matrix(queries["vector"], data_matrix.shape[1])
    trees = CoverTree.of(query_matrix, leaf_size), CoverTree.of(data_matrix, leaf_size)
    query_idx, data_idx, scores = DualTreeSearch(*trees, k, excluded_idx).run()
    return query_ids[query_idx], data_ids[data_idx], scores
