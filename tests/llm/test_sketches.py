"""Tests for weighted-set sketches and sketch-based candidate cell selection."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import linking, scouting
from mailsift.llm.near_dedup import weighted_samples
from mailsift.llm.sketches import (
    WEIGHT_STEP,
    Sketches,
    Tolerance,
    count_differing_samples,
    to_bit_planes,
    weight_bins,
)
from mailsift.session import changed_settings
from mailsift.shipping import ship_package
from mailsift.sources.scratch import Workspace
from mailsift.sources.tables import create_small_df

NUM_SETS = 90
TOLERANCE = Tolerance(samples=120, threshold=0.8)


def make_similar_sets(max_repeats: int) -> tuple[np.ndarray, Sketches]:
    """Return weighted Jaccard similarities and sketches for increasingly sparse subsets of one set."""
    rng = np.random.default_rng(max_repeats)
    keys = rng.integers(2**62, size=200).astype(np.uint64)
    key_weights = rng.integers(4e3, 3e4, 200)
    present = rng.random((NUM_SETS, 200)) >= np.linspace(0, 0.4, NUM_SETS)[:, None]
    counts = present * rng.integers(1, max_repeats + 1, present.shape)
    weights = counts * key_weights
    samples = [
        weighted_samples(keys[row > 0], row[row > 0], TOLERANCE.samples, 0)
        for row in weights
    ]
    quantized_weights = counts * (key_weights // WEIGHT_STEP)
    bins = weight_bins(
        keys[np.nonzero(present)[1]], quantized_weights[present], present.sum(axis=1)
    )
    sketches = Sketches(
        to_bit_planes(np.array(samples)), bins, *[weights.sum(axis=1)] * 2
    )
    intersection, union = (
        op(weights[:, None], weights).sum(-1) for op in (np.minimum, np.maximum)
    )
    return intersection / union, Sketches.read(sketches.column())


@pytest.mark.parametrize("count", [1, 64, 120, 300])
def test_bit_planes_count_samples_with_differing_high_bits(count):
    samples = np.random.default_rng(0).integers(2**64, size=(9, count), dtype=np.uint64)
    planes = to_bit_planes(samples)
    high_bits = samples >> 60
    actual = count_differing_samples(planes[..., None], planes[..., None, :])
    assert (actual == (high_bits[:, None] != high_bits).sum(axis=-1)).all()


@pytest.mark.parametrize("most_repeats", [1, 3, 500])
def test_weight_bins_give_upper_bound_on_similarity(most_repeats):
    similarity, sketches = make_similar_sets(most_repeats)
    pairs = np.triu_indices(NUM_SETS, 1)
    upper_bounds = sketches.greatest_similarity(*pairs)
    assert (upper_bounds >= similarity[pairs]).all()
    if most_repeats == 1:
        assert similarity[pairs][upper_bounds >= 0.8].min() > 0.7


@pytest.mark.parametrize("tile_members", [7, scouting.TILE_MEMBERS])
def test_candidate_cells_match_pairs_passing_sketch_filter(
    spark, monkeypatch, tile_members
):
    similarity, sketches = make_similar_sets(1)
    # The first ten sets already share a component. Each set is in two of three buckets.
    cell = np.arange(NUM_SETS) % 31
    component = np.maximum(np.arange(NUM_SETS), 9)
    rows = [
        (bucket % 3, n, int(cell[n]), int(component[n]), sketch)
        for n, sketch in enumerate(sketches.column().to_pylist())
        for bucket in (n, n + 1)
    ]
    expected = set()
    for left, right in combinations(range(NUM_SETS), 2):
        is_candidate = (
            TOLERANCE.slack(sketches, np.array([left]), np.array([right]))[0] >= 0
        )
        assert is_candidate or similarity[left, right] < 0.8
        if (
            is_candidate
            and cell[left] != cell[right]
            and component[left] != component[right]
        ):
            is_swapped = left > 9 and cell[left] > cell[right]
            expected.add((left, cell[right]) if is_swapped else (right, cell[left]))

    monkeypatch.setattr(scouting, "TILE_MEMBERS", tile_members)
    ship_package(spark)
    schema = "bucket long, member long, cell long, component long, sketch array<long>"
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    with changed_settings(spark, small_batch_conf), Workspace(spark) as workspace:
        candidates_df = scouting.find_candidate_cells(
            create_small_df(spark, rows, schema), TOLERANCE, workspace
        )
        assert (
            set(map(tuple, candidates_df.collect())) == expected and len(expected) > 100
        )


@pytest.mark.parametrize("kinds", [1, 3])
def test_unmatched_members_replicate_to_all_candidate_cells_only_if_top_candidates_fail(
    spark, monkeypatch, kinds
):
    class SameKindComparator:
        def __init__(self, members):
            self.kinds = members["kind"].to_numpy()

        def slack(self, left, right):
            return np.zeros(len(left))

        def similar(self, left, right):
            return self.kinds[left] == self.kinds[right]

    def spy_replicate(members_df, target_cells_df, num_tasks):
        replica_counts.append(target_cells_df.agg(F.sum(F.size("cells"))).first()[0])
        return original_replicate(members_df, target_cells_df, num_tasks)

    replica_counts = []
    original_replicate = linking._travelling
    monkeypatch.setattr(linking, "_travelling", spy_replicate)
    # All sketches are identical, but the bucket's leader matches no other member, so it links no cells.
    sketch = make_similar_sets(1)[1].column().to_pylist()[0]
    rows = [(n, [2], n, 1, 0, n % kinds if n else -1, sketch) for n in range(301)]
    schema = (
        "member long, buckets array<long>, home long, crowd long, bytes long, kind long"
    )
    members_df = create_small_df(spark, rows, f"{schema}, sketch array<long>")
    with Workspace(spark) as workspace:
        result_df = linking.similarity_classes(
            members_df, SameKindComparator, workspace, 12_000, TOLERANCE
        )
        classes = result_df.groupBy("component").agg(F.collect_set("member")).collect()

    expected = [list(range(first_id, 301, kinds)) for first_id in range(1, kinds + 1)]
    assert sorted(sorted(member_ids) for _, member_ids in classes) == expected
    if kinds == 1:
        assert sum(replica_counts) < 3 * len(rows)
