"""Synthetic documents and reference implementations shared across tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import duckdb
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.recipe import SCHEMAS
from mailsift.sources.tables import create_small_df, table_path

SYLLABLES = "ka lo mi nu pe ra si to vu we ba de fi go hu ja".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block budget cell class_id class_size component copies digest doc_hash draw epoch first "
    "held_out id leaf leaks leaking lines member n_tokens n_words number path row score secrets "
    "start statistics"
).split()


def generate_words(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    symbols: Sequence, num_edits: int, seed: int, alphabet: Sequence
) -> list:
    """Return a copy with ``num_edits`` random insertions, deletions and substitutions."""
    rng, edited = random.Random(seed), list(symbols)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        new_symbol = rng.choice(alphabet)
        edited[index : index + 1] = rng.choice(
            [[], [new_symbol], [new_symbol, edited[index]]]
        )
    return edited


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and non-ASCII texts, with null IDs and duplicates."""
    duplicate_text = " ".join(generate_words(902, 60))
    return [
        (900, None),
        (901, ""),
        (902, duplicate_text),
        (902, duplicate_text),
        (902, " ".join(generate_words(903, 60))),
        (None, " ".join(generate_words(904, 60))),
        (None, None),
        (905, " \t\r\n\x0b\x0c "),
        (906, "?! ... 12 34"),
        (907, "Ünï ÇÖDE 漢字 かな 🙂 é́ \x00 नमस्ते İ"),
        (908, " ".join(generate_words(908, 60_000))),
        (-(2**63), "z" * 100_000),
        (2**63 - 1, "one"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a null-padded ``documents`` DataFrame, with extra columns to expose name collisions."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    df = create_small_df(spark, padded_rows, SCHEMAS["documents"])
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def tokenize_lowercase(text: str | None) -> list[str]:
    spaced = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \g<0> ", text or ""
    )
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced.lower())


def levenshtein(left: Sequence, right: Sequence, anywhere: bool = False) -> int:
    """Return the edit distance from ``left`` to ``right``, or its best substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(right) + 1)]
    for left_symbol in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def find_connected_components(
    nodes: Iterable[Hashable], is_similar: Callable
) -> dict[Hashable, set]:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and is_similar(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def run_sql(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.execute(sql).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
