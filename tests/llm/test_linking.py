"""Tests for clustering candidate buckets, treating integers that differ by at most 1 as similar."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import linking
from mailsift.operators.lookup import BUDGET_SETTING, DEFAULT_BUDGET_BYTES
from mailsift.session import changed_settings
from mailsift.sources.scratch import Workspace
from mailsift.sources.tables import create_small_df
from tests.llm.support import find_connected_components

MEMBERS_SCHEMA = (
    "member long, buckets array<long>, home long, crowd long, bytes long, value long"
)
REGION_CELLS = 4


class SpyWorkspace(Workspace):
    """Workspace that records the maximum `cells` array length across all staged tables."""

    most_cells = 0

    def stage(self, df, purpose):
        staged_df = super().stage(df, purpose)
        if "cells" in staged_df.columns:
            max_cells = staged_df.agg(F.max(F.size("cells"))).first()[0] or 0
            self.most_cells = max(self.most_cells, max_cells)
        return staged_df


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BUDGET_BYTES, 1000])
def test_multi_region_bucket_preserves_components_and_bounds_cells_per_row(
    spark, monkeypatch, broadcast_bytes
):
    class AdjacentValueComparator:
        def __init__(self, members):
            self.values = members["value"].to_numpy()

        def slack(self, left, right):
            return np.zeros(len(left))

        def similar(self, left, right):
            return np.abs(self.values[left] - self.values[right]) <= 1

    # Many identical values share a bucket with chains that only cross-cell comparisons can link.
    values = [0] * 60 + random.Random(1).sample(range(10, 130), 60)
    rows = [(member, [14], member, 1, 8, value) for member, value in enumerate(values)]
    monkeypatch.setattr(linking, "REGION_CELLS", REGION_CELLS)
    settings = {BUDGET_SETTING: str(broadcast_bytes)}
    with changed_settings(spark, settings), SpyWorkspace(spark) as workspace:
        members_df = create_small_df(spark, rows, MEMBERS_SCHEMA)
        result_df = linking.similarity_classes(
            members_df, AdjacentValueComparator, workspace, cell_bytes=12_000
        )
        classes = result_df.groupBy("component").agg(F.collect_set("member")).collect()

    components = find_connected_components(
        range(len(values)), lambda a, b: abs(values[a] - values[b]) <= 1
    )
    expected = {
        frozenset(member_ids)
        for member_ids in components.values()
        if len(member_ids) > 1
    }
    assert {frozenset(member_ids) for _, member_ids in classes} == expected
    assert 1 < workspace.most_cells <= REGION_CELLS
