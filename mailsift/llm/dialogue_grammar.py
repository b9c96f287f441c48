"""Find the minimum-cost edits that make a sequence of turns conform to the dialogue grammar.

A conversation is well formed if it is empty, or if an optional system turn is followed by one or
more user/assistant exchanges. Roles are identified by their first letter.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import groupby

from mailsift.errors import InputError
from mailsift.llm.trails import Transition, TransitionPath, extend_best_paths

DELETE, INSERT, KEEP, REROLE = map(ord, "DIKR")
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATES = (START, AFTER_ASSISTANT)

ROUTES_SCHEMA = """array<struct<
    source: int, target: int, cost: bigint, audit: string,
    changes: array<struct<offset: int, steps: array<struct<edit: string, role: string>>>>
>>"""

_ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; a truncated turn adds ``truncated`` unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise InputError(
                "no cost may be negative, and an insertion must cost something"
            )


def routes(
    initials: str, faults: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[dict]:
    """Return the minimum-cost route through a segment of turns for each pair of states.

    The first segment of a conversation starts only from ``START``, and the last keeps only its
    best final state. Routes follow ``ROUTES_SCHEMA`` and are sorted by audit string. ``changes``
    lists the edit steps for each turn that is not simply kept.
    """
    best_routes = []
    for source in [START] if is_first else STATES:
        paths = {source: TransitionPath()}
        for initial, fault in zip(initials, faults):
            paths = extend_best_paths(
                _with_insertions(paths, costs), _allowed_moves(initial, fault, costs)
            )
        if is_last:
            paths = _with_insertions(paths, costs)
            final_state = min(paths.keys() & FINAL_STATES, key=paths.get)
            paths = {final_state: paths[final_state]}
        best_routes += [
            _build_route(source, target, path) for target, path in paths.items()
        ]
    return sorted(best_routes, key=lambda route: route["audit"])


def select_best_routes(routes_by_segment: list[list[dict]]) -> list[int]:
    """Return each segment's route index in the minimum-cost repair of the whole conversation.

    Within a segment no audit string is a prefix of another, so breaking ties by rank is equivalent
    to comparing the audit strings lexicographically.
    """
    paths = {START: TransitionPath()}
    for segment_routes in routes_by_segment:
        moves = (
            Transition(route["source"], route["target"], route["cost"], rank)
            for rank, route in enumerate(segment_routes)
        )
        paths = extend_best_paths(paths, moves)
    return [move.letter for move in min(paths.values()).moves()]


def _next_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


@lru_cache(maxsize=64)
def _allowed_moves(initial: str, fault: str, costs: EditCosts) -> list[Transition]:
    moves = [Transition(state, state, costs.delete, DELETE) for state in STATES]
    if fault in (BLANK, DUPLICATE):
        return moves
    penalty = costs.truncated if fault == TRUNCATED else 0
    if initial == "s":
        moves.append(Transition(START, AFTER_SYSTEM, penalty, KEEP))
    for state in STATES:
        target = _next_state(state)
        if _ROLES[target].startswith(initial):
            moves.append(Transition(state, target, penalty, KEEP))
        else:
            moves.append(Transition(state, target, penalty + costs.rerole, REROLE))
    return moves


def _with_insertions(
    paths: dict[int, TransitionPath], costs: EditCosts
) -> dict[int, TransitionPath]:
    """Extend paths by optionally inserting a user turn, then an assistant turn; more would cycle."""
    for states in ((START, AFTER_SYSTEM, AFTER_ASSISTANT), (AFTER_USER,)):
        moves = (
            Transition(state, _next_state(state), costs.insert, INSERT)
            for state in states
        )
        paths = extend_best_paths(paths, moves, may_stay=True)
    return paths


def _build_route(source: int, target: int, path: TransitionPath) -> dict:
    moves, steps, offset = path.moves(), [], 0
    last_offset = sum(move.letter != INSERT for move in moves) - 1
    for move in moves:
        role = _ROLES[move.target] if move.letter in (INSERT, REROLE) else None
        steps.append(
            (min(offset, last_offset), {"edit": chr(move.letter), "role": role})
        )
        offset += move.letter != INSERT
    steps_by_turn = (
        (turn, [step for _, step in group])
        for turn, group in groupby(steps, lambda s: s[0])
    )
    unchanged = [{"edit": chr(KEEP), "role": None}]
    return {
        "source": source,
        "target": target,
        "cost": path.cost,
        "audit": "".join(chr(move.letter) for move in moves),
        "changes": [
            {"offset": turn, "steps": group}
            for turn, group in steps_by_turn
            if group != unchanged
        ],
    }
