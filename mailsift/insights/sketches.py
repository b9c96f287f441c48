"""Approximate statistics from sketches whose size does not grow with mail volume."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.labels import CLASSES
from mailsift.models.storage import open_model
from mailsift.operators.counting import explode_tokens
from mailsift.operators.lookup import Lookup, TableSize
from mailsift.sources.snapshots import Snapshot

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def build_vocabulary_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog term ``sketch`` per ``week_start`` and ``label``, including empty ones."""
    sketch_aggs = (
        F.expr(
            f"hll_sketch_agg(IF(label = '{label}', term, NULL), {_HLL_LOG_REGISTERS}) {label}"
        )
        for label in CLASSES
    )
    weekly_sketches = explode_tokens(records).groupBy("week_start").agg(*sketch_aggs)
    return weekly_sketches.unpivot("week_start", list(CLASSES), "label", "sketch")


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct term counts for spam, ham and both combined."""
    weekly_sketches = (
        sketches.selectExpr("*", "explode(array(label, 'both')) AS mail_class")
        .groupBy("week_start", "mail_class")
        .agg(F.expr("hll_union_agg(sketch) AS sketch"))
    )
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY mail_class ORDER BY week_start)"
    )
    return weekly_sketches.selectExpr(
        "week_start",
        "mail_class",
        "hll_sketch_estimate(sketch) AS week_terms",
        f"hll_sketch_estimate({cumulative_sketch_sql}) AS terms_to_date",
    )


def frequent_terms(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all terms with at least ``share`` of a day's tokens, and none below ``share / 2``."""
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the token count.
    # Here that is share / 10, which a threshold midway between the two bounds tolerates.
    num_counters = math.ceil(35 / share)
    num_candidates = math.ceil(2 / share)
    return (
        explode_tokens(messages)
        .groupBy("received_on")
        .agg(
            F.expr(f"approx_top_k(term, {num_candidates}, {num_counters}) AS top"),
            F.expr("count(*) AS day_tokens"),
        )
        .selectExpr("received_on", "inline(top) AS (term, estimate)", "day_tokens")
        .filter(F.col("estimate") >= F.col("day_tokens") * (0.75 * share))
    )


def estimate_margin_quantiles(
    scored: DataFrame,
    percents: Sequence[int] = (1, 10, 50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate ``margin`` percentiles per ``received_on``, with rank error at most 1 / accuracy."""
    fractions = [pct / 100 for pct in percents]
    percent_col = F.get(F.lit(list(percents)), "index").alias("pct")
    return (
        scored.groupBy("received_on")
        .agg(
            F.count("margin").alias("messages"),
            F.percentile_approx("margin", fractions, accuracy).alias("margins"),
        )
        .select("*", F.posexplode("margins").alias("index", "margin"))
        .select("received_on", percent_col, "messages", "margin")
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of per-class term counts, with ``depth`` rows of ``width`` cells.

    Counts are never underestimated. The probability of overestimating by more than e / width
    of the class's token count is at most exp(-depth).
    """

    KIND = "count sketch"
    CELLS_TABLE = "cells"

    cells: DataFrame
    depth: int
    width: int

    @classmethod
    def build(
        cls, records: DataFrame, path: str, depth: int = 5, width: int = 1 << 15
    ) -> None:
        """Build a sketch from the tokens of labeled records and save it to ``path``."""
        cells = (
            explode_tokens(records)
            .withColumn("cell", _explode_term_cells(depth, width))
            .groupBy("cell")
            .agg(
                *(
                    F.expr(f"count_if(label = '{label}') AS {label}_count")
                    for label in CLASSES
                )
            )
        )
        snapshot = Snapshot.blank(records.sparkSession, path).put(
            cls.CELLS_TABLE, cells
        )
        snapshot.with_info(kind=cls.KIND, depth=depth, width=width).publish()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountMinSketch:
        """Load a saved sketch."""
        with open_model(spark, path, cls.KIND) as snapshot:
            return cls(
                snapshot.table(cls.CELLS_TABLE),
                snapshot.info["depth"],
                snapshot.info["width"],
            )

    def estimate(self, messages: DataFrame) -> DataFrame:
        """Return ``spam_estimate`` and ``ham_estimate`` for each distinct token in the messages."""
        terms = explode_tokens(messages).select("term").distinct()
        cell_lookup = Lookup(self.cells, ["cell"], TableSize(self.depth * self.width))
        return (
            cell_lookup.attach(
                terms.withColumn("cell", _explode_term_cells(self.depth, self.width))
            )
            .groupBy("term")
            .agg(
                *(F.expr(f"min(ifnull({c}_count, 0)) AS {c}_estimate") for c in CLASSES)
            )
        )


def _explode_term_cells(depth: int, width: int) -> Column:
    cell_exprs = (
        f"{row * width} + pmod(xxhash64({row}, term), {width})" for row in range(depth)
    )
    return F.expr(f"explode(array({', '.join(cell_exprs)}))")
