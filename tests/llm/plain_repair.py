"""Brute-force reference implementation of conversation repair."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from mailsift.llm import EditCosts

WHITESPACE = " \t\n\v\f\r"


def find_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    def classify_turn(index: int, turn: tuple[str, str]) -> str | None:
        if not (stripped := turn[1].strip(WHITESPACE)):
            return "blank"
        if turn in turns[:index]:
            return "duplicate"
        return None if stripped[-1] in ".!?" else "truncated"

    return [classify_turn(*indexed_turn) for indexed_turn in enumerate(turns)]


def find_best_repair(
    turns: list[tuple[str, str]], costs: EditCosts, exhaustive: bool = False
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the minimum-cost repair.

    Unless ``exhaustive`` is set, each step keeps only the best candidate for each final role.
    """

    def encode_roles(candidate: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in candidate[2])

    def prune(candidates: list[tuple]) -> list[tuple]:
        candidates = sorted(
            (c for c in candidates if re.fullmatch("s?(ua)*u?", encode_roles(c))),
            reverse=True,
        )
        return (
            candidates
            if exhaustive
            else list({encode_roles(c)[-1:]: c for c in candidates}.values())
        )

    def expand(candidates: list[tuple], edits: list[tuple]) -> list[tuple]:
        return [
            tuple(a + b for a, b in zip(candidate, edit))
            for candidate in candidates
            for edit in edits
        ]

    def add_insertions(candidates: list[tuple]) -> list[tuple]:
        edits = [(costs.insert, "I", ((role, ""),)) for role in ("user", "assistant")]
        single_insertions = expand(candidates, edits)
        return prune(candidates + single_insertions + expand(single_insertions, edits))

    candidates = add_insertions([(0, "", ())])
    for (role, text), violation in zip(turns, find_violations(turns)):
        edits, penalty = [(costs.delete, "D", ())], costs.truncated * (
            violation == "truncated"
        )
        if violation not in ("blank", "duplicate"):
            edits.append((penalty, "K", ((role, text),)))
            edits += [
                (penalty + costs.rerole, "R", ((r, text),))
                for r in ("user", "assistant")
            ]
        candidates = add_insertions(prune(expand(candidates, edits)))
    return min(
        candidate
        for candidate in candidates
        if re.fullmatch("(s?(ua)+)?", encode_roles(candidate))
    )


def reports(rows: Iterable[tuple], costs: EditCosts = EditCosts()) -> list[tuple]:
    conversations, results = defaultdict(list), []
    for conv_id, turn, *fields in rows:
        filled_fields = (" " if value is None else value for value in fields)
        conversations[conv_id].append((turn is not None, turn or 0, *filled_fields))
    for conv_id, conv_rows in conversations.items():
        turn_numbers = {turn for has_number, turn, _, _ in conv_rows if has_number}
        turns = [row[2:] for row in sorted(conv_rows)]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(turns).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        cost, audit, repaired = find_best_repair(turns, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        results.append(
            (conv_id, gaps, *violation_counts, invalid_transitions, cost, audit, digest)
        )
    return results
