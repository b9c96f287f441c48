"""Skew-resistant left join to a lookup table with unique keys.

Words, mailboxes and models all have a few hot keys, and their lookup tables grow with the
data, so neither a plain shuffle join nor an unconditional broadcast join is safe.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.sources.scratch import stage

BUDGET_SETTING = "spark.mailsift.broadcastBytes"
DEFAULT_BUDGET_BYTES = 128 << 20

# Fixed overhead of a row in a broadcast hash table, excluding variable-width data.
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 8

# Fraction of rows sampled to detect hot keys. Affects performance only, never results.
_SAMPLED_SHARE = 1 / 16


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a single lookup may broadcast."""
    return int(spark.conf.get(BUDGET_SETTING, str(DEFAULT_BUDGET_BYTES)))


@dataclass(frozen=True)
class TableSize:
    """Upper bounds on a table's row count and the total bytes of its strings and nested values."""

    rows: int
    text_bytes: int = 0

    def __add__(self, other: TableSize) -> TableSize:
        return TableSize(self.rows + other.rows, self.text_bytes + other.text_bytes)


# Upper bound for a table with one row per mail date: 100 years of dates.
CALENDAR_SIZE = TableSize(rows=36_600)


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size that is unique on the join keys ``on``."""

    table: DataFrame
    on: list[str]
    size: TableSize

    @classmethod
    def measured(cls, table: DataFrame, *on: str) -> Lookup:
        """Create a lookup, sizing it in one pass over ``table``, which should be cheap to read."""
        num_rows, text_bytes = table.agg(
            F.count("*"), F.sum(_variable_width_bytes(table))
        ).first()
        return cls(table, list(on), TableSize(num_rows, text_bytes or 0))

    def select(self, *columns: Column | str) -> Lookup:
        """Select the join keys and ``columns``, which must not add variable-width data."""
        return replace(self, table=self.table.select(*self.on, *columns))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the lookup table. Unmatched rows get null lookup columns.

        Above the broadcast budget ``rows`` is read more than once, so it must be deterministic.
        """
        budget = get_max_broadcast_bytes(rows.sparkSession)
        if self._fits(budget):
            return rows.join(F.broadcast(self.table), self.on, "left")
        return self._attach_hot_and_cold(rows, budget)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Like ``attach``, but an inner join. The join key types must match the table's.

        Above the broadcast budget, a Bloom filter of that size drops most unmatched rows before
        the shuffle. It is effective for up to about 20 times as many keys as could be broadcast.
        """
        budget = get_max_broadcast_bytes(rows.sparkSession)
        if self._fits(budget):
            return rows.join(F.broadcast(self.table), self.on)
        digest = f"xxhash64({', '.join(f'`{name}`' for name in self.on)})"
        num_words = max(budget // (_BYTES_PER_ROW + 2 * _BYTES_PER_COLUMN), 1)
        word_index = F.expr(f"pmod({digest}, {num_words})")
        mask = F.expr(
            f"shiftleft(1L, int({digest} >>> 58)) | shiftleft(1L, int({digest} >>> 52))"
        )
        bloom = self.table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        candidates = (
            rows.withColumn("_word", word_index)
            .join(F.broadcast(stage(bloom, "key-filter")), "_word")
            .filter(F.col("_bits").bitwiseAND(mask) == mask)
            .drop("_word", "_bits")
        )
        flagged_lookup = replace(
            self, table=self.table.withColumn("_matched", F.lit(True))
        )
        return flagged_lookup.attach(candidates).filter("_matched").drop("_matched")

    def _fits(self, budget: int) -> bool:
        # Count text twice because a hash table stores each key separately from its row.
        return self.size.rows * self._fixed_bytes + 2 * self.size.text_bytes <= budget

    @property
    def _fixed_bytes(self) -> int:
        return _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(self.table.columns)

    def _attach_hot_and_cold(self, rows: DataFrame, budget: int) -> DataFrame:
        """Use a broadcast join for the hot keys in ``rows`` and a shuffle join for the rest.

        A key is hot if its fraction of the sampled rows is at least its fraction of the budget.
        The fractions sum to 1, so the hot keys always fit. Any other key covers at most about a
        millionth of the rows. Hot keys missing from the table are also broadcast, as misses.
        """
        sample = rows.select(*self.on).sample(_SAMPLED_SHARE, seed=0)
        key_counts = stage(
            sample.groupBy(*self.on).agg(F.count("*").alias("_uses")), "key-uses"
        )
        sample_size = key_counts.agg(F.sum("_uses")).first()[0] or 1
        candidates = (
            key_counts.select(
                *self.on, (F.col("_uses") * (budget / sample_size)).alias("_allowance")
            )
            .filter(F.col("_allowance") >= self._fixed_bytes)
            .join(self.table, self.on, "left")
        )
        is_hot = F.col("_allowance") >= self._fixed_bytes + 2 * _variable_width_bytes(
            self.table
        )
        hot_keys = stage(candidates.filter(is_hot), "hot-keys")

        joined = rows.join(F.broadcast(hot_keys), self.on, "left")
        has_null_key = " OR ".join(f"`{name}` IS NULL" for name in self.on)
        is_resolved = F.expr(f"_allowance IS NOT NULL OR {has_null_key}")
        cold = (
            joined.filter(~is_resolved)
            .select(*rows.columns)
            .join(self.table, self.on, "left")
        )
        return joined.filter(is_resolved).drop("_allowance").unionByName(cold)


def _variable_width_bytes(table: DataFrame) -> Column:
    """Estimate a row's variable-width bytes. Nested values count as 4 times their JSON size."""
    lengths = [
        f"octet_length(`{c}`)"
        for c, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    lengths += [
        f"4L * octet_length(to_json(`{c}`))"
        for c, dtype in table.dtypes
        if "<" in dtype
    ]
    return F.expr(" + ".join(["0L", *(f"ifnull({length}, 0)" for length in lengths)]))
