"""Tests that sketch estimates stay within their error bounds."""

from __future__ import annotations

import math

from mailsift.insights import sketches
from mailsift.queries import insights, insights_sql
from mailsift.sources.scratch import stage
from tests.support.compare import run_sql


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(run_sql(data_dir, insights_sql.EXACT_VOCABULARY_SIZES)[1])
    approx_rows = sorted(
        map(tuple, insights.approx_vocabulary_sizes(spark, data_dir).collect())
    )
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx[:2] == exact[:2]
        assert all(
            abs(a - e) <= max(2, 0.05 * e) for a, e in zip(approx[2:], exact[2:])
        )


def test_sketches_merge_across_partitions_and_missing_class_has_no_terms(spark):
    records = spark.range(200_000).selectExpr(
        "int(id % 2) AS week_start", "'ham' AS label", "array(string(id)) AS tokens"
    )
    repartitioned = stage(sketches.build_vocabulary_sketches(records)).repartition(4)
    rows = sketches.estimate_vocabulary_sizes(repartitioned).collect()
    assert len(rows) == 6
    for row in rows:
        expected = 0 if row.mail_class == "spam" else 100_000 * (row.week_start + 1)
        assert abs(row.terms_to_date - expected) <= 0.05 * expected


def assert_frequent_terms(approx_df, exact_rows) -> None:
    estimates = {
        (day, term): (estimate, total)
        for day, term, estimate, total in approx_df.collect()
    }
    for day, term, exact_count, total in exact_rows:
        if (day, term) in estimates:
            estimate, day_tokens = estimates.pop((day, term))
            assert day_tokens == total and exact_count >= 0.005 * total
            assert abs(estimate - exact_count) <= 0.005 * total
        else:
            assert exact_count < 0.01 * total
    assert not estimates


def test_finds_frequent_terms(spark, data_dir):
    exact_rows = run_sql(data_dir, insights_sql.EXACT_DAILY_TERM_COUNTS)[1]
    assert_frequent_terms(insights.approx_frequent_terms(spark, data_dir), exact_rows)


def test_finds_frequent_terms_when_cardinality_far_exceeds_sketch_capacity(spark):
    term = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 210 = 1 THEN 'under' ELSE string(id) END"
    messages = spark.range(200_000).selectExpr(
        "1 AS received_on", f"array({term}) AS tokens"
    )
    exact_rows = [(1, "just", 2000, 200_000), (1, "under", 953, 200_000)]
    assert_frequent_terms(sketches.frequent_terms(messages), exact_rows)


def test_margin_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_margins = dict(run_sql(data_dir, insights_sql.EXACT_DAILY_MARGINS)[1])
    rows = insights.approx_margin_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (d, p) for d in exact_margins for p in (1, 10, 50, 90, 99)
    }
    for day, pct, message_count, margin in rows:
        assert message_count == len(exact_margins[day])
        lower_bound = exact_margins[day][
            max(math.floor(message_count * (pct - 0.5) / 100), 1) - 1
        ]
        upper_bound = exact_margins[day][
            math.ceil(message_count * (pct + 0.5) / 100) - 1
        ]
        assert lower_bound - 1e-9 <= margin <= upper_bound + 1e-9


def test_approx_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    exact_rows = sorted(run_sql(data_dir, insights_sql.EXACT_INCOMING_TERM_COUNTS)[1])
    approx_rows = sorted(
        map(tuple, insights.approx_term_counts(spark, data_dir).collect())
    )
    assert [row[0] for row in approx_rows] == [row[0] for row in exact_rows]
    for column in (1, 2):
        errors = [
            approx[column] - exact[column]
            for approx, exact in zip(approx_rows, exact_rows)
        ]
        error_bound = math.ceil(0.0001 * exact_rows[0][column + 2])
        assert min(errors) >= 0
        assert sum(error <= error_bound for error in errors) >= 0.99 * len(errors)


def test_count_min_sketch_size_and_error_are_bounded_for_large_vocabulary(
    spark, tmp_path
):
    records = spark.range(400_000).selectExpr(
        "'spam' AS label", "array(string(id)) AS tokens"
    )
    sketches.CountMinSketch.build(records, str(tmp_path))
    sketch = sketches.CountMinSketch.load(spark, str(tmp_path))
    assert sketch.cells.count() <= sketch.depth * sketch.width < 400_000
    in_bounds = sketch.estimate(records).filter(
        "spam_estimate BETWEEN 1 AND 41 AND ham_estimate = 0"
    )
    assert in_bounds.count() >= 0.99 * 400_000
