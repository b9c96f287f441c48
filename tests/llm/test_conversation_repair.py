"""Tests for conversation structure repair. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm import EditCosts, repair_conversations, trails
from mailsift.llm.dialogue_grammar import select_best_routes, routes
from mailsift.llm.recipe import SCHEMAS, read_corpus_table
from mailsift.llm.trails import Transition, TransitionPath
from mailsift.operators.lookup import BUDGET_SETTING
from mailsift.session import changed_settings
from mailsift.sources.tables import create_small_df
from tests.llm.plain_repair import find_best_repair, find_violations, reports
from tests.support.compare import assert_same_rows

CHEAP_INSERTIONS = EditCosts(rerole=3, delete=3, insert=1, truncated=2)
UNIFORM_COSTS = EditCosts(rerole=1, delete=1, insert=1, truncated=1)


def conversations(spark, rows):
    conflicting_columns = (
        "place",
        "fault",
        "content",
        "start",
        "audit",
        "cost",
        "reader",
        "position",
    )
    df = create_small_df(spark, rows, SCHEMAS["conversations"])
    return df.withColumns({name: F.lit("extra") for name in conflicting_columns})


def generate_turns(rng: random.Random, num_turns: int) -> list[tuple[str, str]]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", "unknown", ""]
    text_factories = [lambda n: f"Turn {n}."] * 6 + [
        lambda n: f"Cut {n}",
        lambda n: "Again!",
        lambda n: " ",
    ]
    return [
        (rng.choice(roles), rng.choice(text_factories)(n)) for n in range(num_turns)
    ]


def encode_turns(turns: list[tuple[str, str]]) -> tuple[str, str]:
    violation_codes = "".join(
        (violation or "-")[0] for violation in find_violations(turns)
    )
    return "".join(role[:1] or "?" for role, _ in turns), violation_codes


@pytest.mark.parametrize("modulus", [trails.HASH_MODULUS, 3, 1])
def test_paths_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(trails, "HASH_MODULUS", modulus)
    rng = random.Random(0)
    paths = {"": TransitionPath()}
    for _ in range(1500):
        prefix = rng.choice(list(paths)[-6:])
        letter = rng.choice("ab")
        paths.setdefault(
            prefix + letter, paths[prefix].then(Transition(0, 0, 0, ord(letter)))
        )
    assert max(map(len, paths)) > 100
    for left, right in product(rng.sample(list(paths), 60), repeat=2):
        assert paths[left].common_length(paths[right]) == len(
            commonprefix([left, right])
        )
        assert (paths[left] < paths[right]) == (left < right)


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTIONS, UNIFORM_COSTS])
def test_route_matches_exhaustive_search(costs):
    rng = random.Random(1)
    for _ in range(60):
        turns = generate_turns(rng, rng.randint(1, 4))
        (route,) = routes(*encode_turns(turns), True, True, costs)
        assert (route["cost"], route["audit"]) == find_best_repair(
            turns, costs, exhaustive=True
        )[:2]


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTIONS, UNIFORM_COSTS])
def test_segmented_repair_preserves_tie_breaking(costs):
    rng = random.Random(2)
    for size in [1, 2, 3, 7] * 10:
        turns = generate_turns(rng, 21)
        segments = [
            routes(
                *(codes[start : start + size] for codes in encode_turns(turns)),
                not start,
                start + size >= 21,
                costs,
            )
            for start in range(0, 21, size)
        ]
        audit = "".join(
            segment[rank]["audit"]
            for segment, rank in zip(segments, select_best_routes(segments))
        )
        assert audit == find_best_repair(turns, costs)[1]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Two and two?"),
        (2, "user", "Two and two?"),
        (5, "user", "Four. "),
        (6, "user", "And thr"),
        (7, "assistant", "\t"),
    ]
    repair = repair_conversations(conversations(spark, [(9, *turn) for turn in turns]))
    assert_same_rows(repair.report, [(9, 2, 1, 1, 1, 3, 7, "KKDRDD")])
    assert [
        tuple(row)
        for row in repair.turns.orderBy("position").drop("position").collect()
    ] == [
        (9, "system", "Be brief.", "K", 0),
        (9, "user", "Two and two?", "K", 1),
        (9, "assistant", "Four. ", "R", 5),
    ]


@pytest.mark.parametrize(
    "costs, stretch_turns", [(EditCosts(), 4096), (CHEAP_INSERTIONS, 5)]
)
def test_conversations_of_any_length_match_brute_force(spark, costs, stretch_turns):
    rng = random.Random(3)
    rows = [
        (conv_id, rng.choice([n] * 9 + [n + 1, None]), *turn)
        for conv_id, num_turns in enumerate([400, *rng.choices(range(1, 12), k=120)])
        for n, turn in enumerate(generate_turns(rng, num_turns))
    ]
    expected = reports(rows, costs)
    assert ("I" in "".join(row[7] for row in expected)) == (costs is CHEAP_INSERTIONS)
    settings = {
        BUDGET_SETTING: str(200 * stretch_turns),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with changed_settings(spark, settings):
        repair = repair_conversations(conversations(spark, rows), costs, stretch_turns)
        assert_same_rows(repair.transcript_digests(), expected)
    files = [path for path in repair.turns.inputFiles() if "ordered-turns" in path]
    longest_conversation = spark.read.parquet(*files).filter("conv_id = 0")
    assert longest_conversation.select("_metadata.file_name").distinct().count() > 2


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, None, "user", "Hi?"),
        (2, None, None, "Ja 🙂!\n"),
    ]
    rows += [(None, 3, "user", "Lost."), (None, 1, "user", "x" * 300_000 + ".")]
    rows += [(3, 0, "user", "Again.")] * 500 + [
        (3, 0, "assistant", "Again."),
        (4, 0, "", ""),
    ]
    repair = repair_conversations(conversations(spark, rows), stretch_turns=64)
    assert_same_rows(repair.transcript_digests(), reports(rows))


def test_handles_gap_count_overflow_and_empty_input(spark):
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    report = repair_conversations(conversations(spark, rows)).report
    assert_same_rows(report, [(1, None, 0, 0, 0, 0, 0, "KK")])
    assert repair_conversations(conversations(spark, [])).transcript_digests().isEmpty()


def test_sample_conversations_match_brute_force(spark, sample_dir):
    turns = read_corpus_table(spark, sample_dir, "conversations")
    assert_same_rows(
        repair_conversations(turns).transcript_digests(), reports(turns.collect())
    )


def test_rejects_zero_insertion_cost():
    with pytest.raises(InputError):
        EditCosts(insert=0)
