"""Term distribution divergence between each language's sources, and their overrepresented terms.

Terms are pre-aggregated over a few megabytes of text at a time and then summed by Spark, so neither
a hot source nor a frequent term causes task skew. To compare sources, a language's vocabulary is
partitioned into *slices* and its sources into *panels*. Each task compares the run-length encoded
columns (see ``run_columns``) of two panels for one slice; the partial sums are then aggregated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailsift.errors import InputError
from mailsift.llm.arrays import (
    sizes_to_run_ids,
    find_run_offsets,
    text_chunk_slices,
    whole,
)
from mailsift.llm.run_columns import RunLengthColumn, cluster_term_positions
from mailsift.llm.texts import WordBatch
from mailsift.operators.lookup import Lookup
from mailsift.operators.ordering import top_n_per_group
from mailsift.session import parallelism
from mailsift.shipping import ship_package
from mailsift.sources.scratch import stage, stage_large

# Shares are fixed-point integers at this scale. Their squares, and sums of those, fit in 64 bits.
FIXED_POINT_SCALE = 1_000_000_000

_CHUNK_BYTES = 8 << 20
# To use otherwise idle cores, slices may shrink to this fraction of their full size.
_MIN_DENSITY = 1 / 16
_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences bigint, documents bigint"
)
_PAIR_SUMS = pa.schema(
    dict.fromkeys(("lang", "source", "item"), pa.string())
    | dict.fromkeys(("vocabulary", "unseen_value", "terms", "value"), pa.int64())
)


@dataclass(frozen=True)
class SourceDivergence:
    """Source divergence audit, with settings for term filtering, output size and partitioning.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's
    vocabulary is the ``V`` terms found in at least ``min_documents`` of its documents. In a source
    or language with ``N`` occurrences of those terms, a term that occurs ``count`` times has the
    smoothed share ``1 + floor(FIXED_POINT_SCALE * (count + 1) / (N + V))``. The divergence of share
    ``p`` from share ``q`` is ``floor((p - q)**2 / q)``, a summand of Pearson's chi-square. All
    arithmetic is exact.
    """

    min_documents: int = 3
    top_terms: int = 200
    slice_counts: int = 1 << 19
    panel_sources: int = 128

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise InputError("all settings of a divergence audit must be positive")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return a report of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

        In part ``pair``, the items are the language's other sources, and the value is this source's
        divergence from each over the vocabulary, or 0 if that is empty. In part ``term``, the items
        are the source's ``top_terms`` most overrepresented terms relative to the language. Ranks
        start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes.

        A null ``text``, ``lang`` or ``source`` is treated as an empty string, and sources without
        terms are still compared. Texts are never truncated, and duplicate rows are each counted.
        Other columns are ignored, and empty input gives empty output.
        """
        counts_df = self._kept_counts(docs)
        source_lookup = self._sources(counts_df)
        shares_df = source_lookup.attach(counts_df.where("term IS NOT NULL"))
        shares_df = shares_df.withColumn(
            "share", smoothed_share("occurrences", "total")
        )
        return _ranked_pairs(shares_df, source_lookup.table).unionByName(
            self._ranked_terms(shares_df)
        )

    def _kept_counts(self, docs: DataFrame) -> DataFrame:
        """Count vocabulary terms per source, adding a null-term placeholder row for each source."""
        ship_package(docs.sparkSession)
        columns = ("lang", "source", "text")
        texts_df = docs.select(
            *(F.make_valid_utf8(F.coalesce(c, F.lit(""))).alias(c) for c in columns)
        )
        term_window = Window.partitionBy("term", "lang")
        counts_df = (
            texts_df.mapInArrow(_count_terms, _COUNTS_SCHEMA)
            .groupBy("term", "lang", "source")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.sum("documents").alias("documents"),
            )
            .withColumns(
                {
                    "documents": F.sum("documents").over(term_window),
                    "lang_occurrences": F.sum("occurrences").over(term_window),
                    "first_source": F.col("source")
                    == F.min("source").over(term_window),
                }
            )
            .where(F.isnull("term") | (F.col("documents") >= self.min_documents))
        )
        return stage_large(counts_df.drop("documents"), "kept-terms")

    def _sources(self, counts_df: DataFrame) -> Lookup:
        """Build a per-source lookup of source and language totals, and slice and panel layout."""
        sources_df = counts_df.groupBy("lang", "source").agg(
            F.sum("occurrences").alias("total"),
            F.count("term").alias("terms"),
            F.expr("count(term) FILTER (WHERE first_source) AS own_terms"),
        )
        lang_window = Window.partitionBy("lang")
        num_panels = F.ceil(F.count("*").over(lang_window) / self.panel_sources)
        source_rank = F.row_number().over(lang_window.orderBy("terms", "source"))
        assigned_df = sources_df.withColumns(
            {"panels": num_panels, "panel": source_rank % num_panels}
        )
        max_panel_terms = F.max(
            F.sum("terms").over(Window.partitionBy("lang", "panel"))
        ).over(lang_window)
        min_slices, max_slices = (
            F.ceil(max_panel_terms / (self.slice_counts * density))
            for density in (1, _MIN_DENSITY)
        )
        cores = F.lit(parallelism(counts_df.sparkSession))
        plan_df = assigned_df.select(
            *("lang", "source", "total", "panel", "panels"),
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("own_terms").over(lang_window).alias("vocabulary"),
            F.greatest(min_slices, F.least(max_slices, cores), F.lit(1)).alias(
                "slices"
            ),
        )
        return Lookup.measured(stage(plan_df, "sources"), "lang", "source")

    def _ranked_terms(self, shares_df: DataFrame) -> DataFrame:
        overrepresented_df = (
            shares_df.withColumn(
                "usual", smoothed_share("lang_occurrences", "lang_total")
            )
            .where("share > usual")
            .selectExpr(
                *("lang", "source", "'term' AS part", "term AS item"),
                "(share - usual) * (share - usual) DIV usual AS value",
            )
        )
        order = [F.desc("value"), "item"]
        top_df = top_n_per_group(
            overrepresented_df, ["lang", "source"], order, self.top_terms
        )
        return top_df.withColumnRenamed("place", "rank")


def smoothed_share(count_sql: str, total_sql: str) -> Column:
    """Return a term's add-one smoothed share, scaled by ``FIXED_POINT_SCALE``.

    Takes SQL expressions for the term count and the total, and requires a ``vocabulary`` column.
    """
    divisor = f"({total_sql} + vocabulary)"
    bigint_sql = f"try_multiply({count_sql} + 1L, {FIXED_POINT_SCALE}L) DIV {divisor}"
    decimal_sql = (
        f"CAST({count_sql} + 1L AS decimal(20, 0)) * {FIXED_POINT_SCALE} DIV {divisor}"
    )
    return F.expr(f"1 + IF(vocabulary = 0, 0, coalesce({bigint_sql}, {decimal_sql}))")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Rows from the same source share the most terms, so sort them into the same chunk.
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            yield from _count_chunk_terms(batch[chunk])


def _count_chunk_terms(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield term counts per source. The rows must be sorted by language and source."""
    source_keys = rows.select(["lang", "source"])
    bounds = find_run_offsets(
        *(column.dictionary_encode().indices.to_numpy() for column in source_keys)
    )
    source_ids = sizes_to_run_ids(np.diff(bounds))
    words = WordBatch.terms(rows["text"])
    terms = words.strings().dictionary_encode()
    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32 | sizes_to_run_ids(words.counts)
    )
    postings = find_run_offsets(occurrences)
    term, row = np.divmod(occurrences[postings[:-1]], 1 << 32)
    runs = find_run_offsets(term, source_ids[row])

    def build_batch(
        row: np.ndarray, term: pa.Array, *counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = [*source_keys.take(row).columns, term, *counts]
        return pa.record_batch(
            columns, ["lang", "source", "term", "occurrences", "documents"]
        )

    term_strings = terms.dictionary.take(term[runs[:-1]])
    yield build_batch(
        row[runs[:-1]], term_strings, np.diff(postings[runs]), np.diff(runs)
    )
    zeros = np.zeros(len(bounds) - 1, np.int64)
    yield build_batch(bounds[:-1], pa.nulls(len(zeros), pa.string()), zeros, zeros)


def _ranked_pairs(shares_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def group_by_tile(
        df: DataFrame, slice_id: Column, *columns: Column | str
    ) -> GroupedData:
        tile = {
            "language": F.col("lang"),
            "slice": F.col("slice"),
            "low": F.least("panel", "facing"),
            "high": F.greatest("panel", "facing"),
        }
        replicated_df = df.withColumn("slice", slice_id).withColumn(
            "facing", explode_range("panels")
        )
        keys = (key.alias(name) for name, key in tile.items())
        return replicated_df.select(
            *keys, F.col("source").alias("name"), *columns
        ).groupBy(*tile)

    counts = group_by_tile(
        shares_df, F.pmod(F.xxhash64("term"), "slices"), "term", "occurrences", "share"
    )
    unseen_share = smoothed_share("0", "total").alias("unseen")
    members = group_by_tile(
        sources_df, explode_range("slices"), "panel", "vocabulary", unseen_share
    )
    rank_window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        counts.cogroup(members)
        .applyInArrow(_compare_sources, from_arrow_schema(_PAIR_SUMS))
        .groupBy("lang", "source", "item", "vocabulary", "unseen_value")
        # Terms absent from both panels all contribute the same value, so add them as one final run.
        .agg(F.expr("sum(value) + (vocabulary - sum(terms)) * unseen_value AS value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(rank_window))
    )


def _compare_sources(counts: pa.Table, members: pa.Table) -> pa.Table:
    """Compute one slice's partial divergences for source pairs across two panels or within one."""
    term = whole(counts["term"]).dictionary_encode().indices.to_numpy()
    source = pc.index_in(counts["name"], value_set=whole(members["name"])).to_numpy()
    positions = cluster_term_positions(term, source, counts["occurrences"].to_numpy())
    shares = counts["share"].to_numpy()
    source_order = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[source_order], np.arange(members.num_rows + 1))

    encoded = []
    for member, (start, end) in zip(members.to_pylist(), pairwise(bounds)):
        column = np.full(len(positions), member["unseen"])
        source_rows = source_order[start:end]
        column[positions[term[source_rows]]] = shares[source_rows]
        encoded.append((member, RunLengthColumn.of(column)))

    sums = []
    for (left, left_column), (right, right_column) in combinations(encoded, 2):
        if left["panel"] != right["panel"] or left["low"] == left["high"]:
            values = left_column.divergences(right_column)
            for (observed, reference), value in zip(
                [(left, right), (right, left)], values
            ):
                pair_key = observed["language"], observed["name"], reference["name"]
                unseen_value = (
                    observed["unseen"] - reference["unseen"]
                ) ** 2 // reference["unseen"]
                sums.append(
                    (
                        *pair_key,
                        observed["vocabulary"],
                        unseen_value,
                        len(positions),
                        value,
                    )
                )
    return pa.Table.from_pylist(
        [dict(zip(_PAIR_SUMS.names, row)) for row in sums], _PAIR_SUMS
    )
