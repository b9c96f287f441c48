"""Tests for global ranking, random shuffling, train/test splits and ranking metrics."""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.operators import metrics, sampling
from mailsift.operators.ordering import rank_globally
from mailsift.session import changed_settings
from mailsift.sources.tables import create_small_df
from tests.support import plain
from tests.support.compare import assert_same_rows

NUM_ROWS = 3001
TOLERANCE = 3 / math.sqrt(NUM_ROWS)


def collect_ordered_ids(df) -> list[int]:
    ranked_rows = sorted(df.select("place", "id").collect())
    assert [rank for rank, _ in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    return [row_id for _, row_id in ranked_rows]


def collect_train_ids(split_df) -> set[int]:
    return {row.id for row in sampling.filter_split(split_df, sampling.TRAIN).collect()}


def test_global_rank_spans_range_partitions_with_skewed_sort_key(spark):
    df = spark.range(NUM_ROWS).selectExpr("id", "IF(id % 3 = 0, 50, id % 101) AS time")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_ordered_ids(rank_globally(df, [F.desc("time"), F.asc("id")]))
    assert actual == sorted(
        range(NUM_ROWS), key=lambda n: (-(n % 101 if n % 3 else 50), n)
    )


def test_shuffle_depends_on_seed_not_partitioning(spark):
    df = spark.range(NUM_ROWS)
    shuffled_ids = collect_ordered_ids(sampling.shuffle(df, ["id"]))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert (
            collect_ordered_ids(sampling.shuffle(df.repartition(5), ["id"]))
            == shuffled_ids
        )
    assert collect_ordered_ids(sampling.shuffle(df, ["id"], seed=1)) != shuffled_ids

    ascending_fraction = sum(a < b for a, b in pairwise(shuffled_ids)) / NUM_ROWS
    low_id_fraction = sum(n < NUM_ROWS / 2 for n in shuffled_ids[: NUM_ROWS // 2]) / (
        NUM_ROWS // 2
    )
    assert (ascending_fraction, low_id_fraction) == pytest.approx(
        (0.5, 0.5), abs=TOLERANCE
    )


def test_exact_split_rounds_down_and_produces_nested_train_sets(spark):
    df = spark.range(NUM_ROWS)
    train_sets = [
        collect_train_ids(sampling.exact_split(df, ["id"], pct))
        for pct in (0, 33, 70, 100)
    ]
    assert [len(train_ids) for train_ids in train_sets] == [0, 990, 2100, NUM_ROWS]
    assert train_sets[1] < train_sets[2]


def test_random_split_is_stable_when_rows_are_added(spark):
    small_df, large_df = (
        sampling.random_split(spark.range(n), ["id"], 0.6) for n in (500, NUM_ROWS)
    )
    assert collect_train_ids(small_df) == {
        n for n in collect_train_ids(large_df) if n < 500
    }
    assert len(collect_train_ids(large_df)) / NUM_ROWS == pytest.approx(
        0.6, abs=TOLERANCE
    )
    assert collect_train_ids(
        sampling.random_split(spark.range(500), ["id"], 0.6, 1)
    ) != collect_train_ids(small_df)


def test_out_of_range_split_ratios_are_rejected(spark):
    with pytest.raises(InputError):
        sampling.exact_split(spark.range(1), ["id"], 101)
    with pytest.raises(InputError):
        sampling.random_split(spark.range(1), ["id"], 60)


def margins(spark, labeled_margins):
    return create_small_df(spark, labeled_margins, "label string, margin decimal(18,6)")


def test_auc_equals_fraction_of_concordant_pairs(spark):
    rng = Random(3)
    labeled_margins = [
        (label, Decimal(rng.randrange(-20, 20) + shift) / 4)
        for label, shift in (("spam", 6), ("ham", 0))
        for _ in range(150)
    ]
    auc_df = metrics.area_under_roc(margins(spark, labeled_margins))
    assert_same_rows(auc_df, [(150, 150, plain.auc(labeled_margins))])


def test_ranking_metrics_without_any_ham(spark):
    spam_only_df = margins(
        spark, [("spam", Decimal(1)), ("spam", Decimal(1)), ("ham", None)]
    )
    assert_same_rows(metrics.area_under_roc(spam_only_df), [(2, 0, None)])
    assert_same_rows(
        metrics.roc_curve(spam_only_df), [(Decimal("1.000000"), 2, 0, 1.0, None, 1.0)]
    )
    assert metrics.find_thresholds_at_fpr(spam_only_df, [10]).isEmpty()


def test_accuracy_is_null_for_empty_input(spark):
    empty_df = create_small_df(spark, [], "label string, verdict string")
    assert metrics.accuracy(empty_df) is None
    assert_same_rows(metrics.compute_confusion_matrix(empty_df), [(0, 0, 0, 0, None)])
