"""Deterministic shuffles and splits based on a seed and row keys, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.functions.hashing import seeded_uniform
from mailsift.operators.ordering import with_row_number
from mailsift.session import parallelism

DEFAULT_SEED = 42
TRAIN = "train"
TEST = "test"

# Use enough blocks for hash partitioning to spread them evenly across shuffle partitions.
_BLOCKS_PER_PARTITION = 16


def shuffle(
    df: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random row number ``place``, from 1 to ``places``. ``key_cols`` must be unique."""
    block = F.floor(
        F.col("_draw") * (parallelism(df.sparkSession) * _BLOCKS_PER_PARTITION)
    )
    randomized = df.withColumn("_draw", seeded_uniform(seed, *key_cols))
    return with_row_number(randomized, block, ["_draw", *key_cols]).drop("_draw")


def exact_split(
    df: DataFrame, key_cols: Sequence[str], train_pct: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle rows and add ``side``: train for the first ``train_pct`` percent, rounded down."""
    if not 0 <= train_pct <= 100:
        raise InputError(
            f"the training percentage must lie between 0 and 100, not {train_pct}"
        )
    is_train = F.col("place") * 100 <= F.col("places") * train_pct
    return shuffle(df, key_cols, seed).withColumn("side", _split_name(is_train))


def random_split(
    df: DataFrame,
    key_cols: Sequence[str],
    train_fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign ``side`` independently per key. Needs no shuffle and is stable as rows are added."""
    if not 0 <= train_fraction <= 1:
        raise InputError(
            f"the training share must lie between 0 and 1, not {train_fraction}"
        )
    return df.withColumn(
        "side", _split_name(seeded_uniform(seed, *key_cols) < train_fraction)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Keep the rows assigned to the given split (train or test)."""
    return df.filter(F.col("side") == split)


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)
