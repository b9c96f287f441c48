"""Global ranks and running totals without moving all rows to a single partition.

The sort order is split into blocks. Each block is aggregated independently, and only the block
totals, one row per block, are accumulated sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.sources.scratch import stage


def with_running_totals(
    df: DataFrame,
    block: Column,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum over preceding rows and the group total for each column in ``sum_cols``.

    The new columns are ``<column>_before`` and ``<column>_total``. Rows are ordered by
    ``block`` and then by ``order_by``, and the caller must ensure that no block is large. The
    grouping columns ``by`` must not be null.
    """
    blocked = stage(df.withColumn("_block", block), "blocks")
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*by).orderBy("_block")
    offset_window = group_window.rowsBetween(*preceding)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_window = (
        Window.partitionBy(*by, "_block").orderBy(*order_by).rowsBetween(*preceding)
    )

    totals = blocked.groupBy(*by, "_block").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = totals.select(
        *by,
        "_block",
        *(F.sum(name).over(offset_window).alias(f"{name}_before") for name in sum_cols),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in sum_cols),
    )
    return (
        blocked.join(offsets, [*by, "_block"])
        .withColumns(
            {
                f"{name}_before": F.zeroifnull(f"{name}_before")
                + F.zeroifnull(F.sum(name).over(block_window))
                for name in sum_cols
            }
        )
        .drop("_block")
    )


def with_previous(df: DataFrame, by: str, block: Column, value_col: str) -> DataFrame:
    """Add ``previous``, the next smaller ``value_col`` in the group, or null for the minimum.

    Values must be unique and non-null within a group, and ``block`` must be non-decreasing in them.
    """
    blocked = df.withColumn("_block", block)
    prev_max = (
        F.lag(value_col)
        .over(Window.partitionBy(by).orderBy("_block"))
        .alias("previous")
    )
    prev_in_block = F.lag(value_col).over(
        Window.partitionBy(by, "_block").orderBy(value_col)
    )
    block_maxima = blocked.groupBy(by, "_block").agg(F.max(value_col).alias(value_col))
    joined = blocked.join(block_maxima.select(by, "_block", prev_max), [by, "_block"])
    return joined.withColumn("previous", F.coalesce(prev_in_block, "previous")).drop(
        "_block"
    )


def with_row_number(
    df: DataFrame, block: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number as ``place`` and the total row count as ``places``."""
    counted = with_running_totals(
        df.withColumn("_row", F.lit(1)), block, order_by, ["_row"]
    )
    return counted.selectExpr(
        "*", "_row_before + 1 AS place", "_row_total AS places"
    ).drop("_row", "_row_before", "_row_total")


def rank_globally(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Apply ``with_row_number`` with range partitions as blocks. The order must have no ties."""
    return with_row_number(
        df.repartitionByRange(*order_by), F.spark_partition_id(), order_by
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the 1-based row number as ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    in every task before the shuffle, so even a very large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n:d}")
