"""Tests for the skew-safe lookup join."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators import lookup
from mailsift.operators.lookup import BUDGET_SETTING, Lookup, TableSize
from mailsift.session import changed_settings
from tests.support.compare import assert_same_rows


@pytest.fixture
def table(spark) -> DataFrame:
    return spark.range(3000).selectExpr("concat('w', id) AS term", "id AS value")


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed rows: 1/3 share a matching join key, 1/6 an unmatched key, 1/6 a null key."""
    term = """CASE id % 6 WHEN 0 THEN 'w1' WHEN 1 THEN 'w1' WHEN 2 THEN 'stranger'
                          WHEN 3 THEN NULL ELSE concat('w', id) END"""
    return spark.range(6000).selectExpr("id", f"{term} AS term")


@pytest.fixture
def staged(monkeypatch) -> dict[str, DataFrame]:
    """Capture the DataFrames staged by lookups, keyed by purpose."""
    captured, stage = {}, lookup.stage
    monkeypatch.setattr(
        lookup,
        "stage",
        lambda df, purpose: captured.setdefault(purpose, stage(df, purpose)),
    )
    return captured


def test_table_size_includes_row_count_and_text_length(table):
    assert Lookup.measured(table.filter("id < 20"), "term").size == TableSize(20, 50)
    assert Lookup.measured(table.limit(0), "term").size == TableSize(0, 0)


@pytest.mark.parametrize("budget", [0, 2_000, 100_000, 10_000_000])
def test_attach_equals_left_join_for_any_budget(spark, table, rows, budget):
    with changed_settings(spark, {BUDGET_SETTING: str(budget)}):
        joined = Lookup.measured(table, "term").attach(rows)
    expected = rows.join(table, "term", "left")
    assert joined.columns == expected.columns
    assert_same_rows(joined, expected)


def test_broadcasts_entire_table_when_within_budget(table, rows, staged):
    Lookup.measured(table, "term").attach(rows)
    assert not staged


def test_broadcasts_only_hot_keys_including_unmatched_when_over_budget(
    spark, table, rows, staged
):
    with changed_settings(spark, {BUDGET_SETTING: "2000"}):
        Lookup.measured(table, "term").attach(rows)
    hot_keys = staged["hot-keys"].select("term", "value")
    assert_same_rows(hot_keys, [("w1", 1), ("stranger", None), (None, None)])


def test_does_not_stage_input_rows_when_over_budget(spark, table, rows, staged):
    with changed_settings(spark, {BUDGET_SETTING: "2000"}):
        Lookup.measured(table, "term").attach(rows)
    assert sum(df.count() for df in staged.values()) < rows.count() / 20


def test_hot_key_with_oversized_value_is_not_broadcast(spark, table, rows, staged):
    wide_table = table.withColumn("value", F.repeat(F.lit("x"), 5000))
    with changed_settings(spark, {BUDGET_SETTING: "2000"}):
        joined = Lookup.measured(wide_table, "term").attach(rows)
    assert not staged["hot-keys"].filter("value IS NOT NULL").count()
    assert joined.filter("term = 'w1' AND length(value) = 5000").count() == 2000


@pytest.mark.parametrize("budget", [0, 20_000, 10_000_000])
def test_matching_equals_inner_join_for_any_budget(spark, table, rows, budget):
    with changed_settings(spark, {BUDGET_SETTING: str(budget)}):
        joined = Lookup.measured(table, "term").matching(rows)
    assert_same_rows(joined, rows.join(table, "term"))


def test_prefilters_most_unmatched_rows_when_over_budget(spark, table, staged):
    unmatched_df = spark.range(16_000).selectExpr("concat('x', id) AS term")
    with changed_settings(spark, {BUDGET_SETTING: "40000"}):
        assert Lookup.measured(table, "term").matching(unmatched_df).isEmpty()
    assert staged["key-uses"].count() < 100
