"""Minimum-cost paths through a small state machine, with ties broken lexicographically.

Dynamic programming that copied each candidate path would take quadratic time and memory. Instead,
a path is a single node that points to the path it extends, so candidates share their prefixes.
Two paths are compared by finding their lowest common ancestor in logarithmic time (binary lifting).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

HASH_BASE = 1_000_003
HASH_MODULUS = 2**61 - 1


class Transition(NamedTuple):
    """An edge between two states. ``letter`` must be unique among transitions from one state."""

    source: int
    target: int
    cost: int
    letter: int


@dataclass(frozen=True, eq=False, repr=False, slots=True)
class TransitionPath:
    """A sequence of transitions. ``ancestors[k]`` is the prefix without the last ``2**k`` of them.

    Paths being compared must descend from the same empty root, and no path may be extended twice
    with the same letter. This guarantees that equal paths are the same object.
    """

    last: Transition | None = None
    length: int = 0
    cost: int = 0
    digest: int = 0
    ancestors: tuple[TransitionPath, ...] = ()

    def then(self, transition: Transition) -> TransitionPath:
        """Return a new path with ``transition`` appended."""
        ancestors = [self]
        while len(ancestors[-1].ancestors) >= len(ancestors):
            ancestors.append(ancestors[-1].ancestors[len(ancestors) - 1])
        digest = (self.digest * HASH_BASE + transition.letter + 1) % HASH_MODULUS
        return TransitionPath(
            transition,
            self.length + 1,
            self.cost + transition.cost,
            digest,
            tuple(ancestors),
        )

    def prefix(self, length: int) -> TransitionPath:
        """Return the path made up of the first ``length`` transitions."""
        path = self
        while path.length > length:
            path = path.ancestors[(path.length - length).bit_length() - 1]
        return path

    def common_length(self, other: TransitionPath) -> int:
        """Return the length of the longest common prefix of the two paths."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        # Unequal hashes prove a difference. Equal hashes are verified, so a collision only adds a pass.
        while left is not right:
            for level in reversed(range(len(left.ancestors))):
                if level < len(left.ancestors):
                    ancestor_pair = left.ancestors[level], right.ancestors[level]
                    if ancestor_pair[0].digest != ancestor_pair[1].digest:
                        left, right = ancestor_pair
            left = left.ancestors[0]
            right = right.ancestors[0]
        return left.length

    def __lt__(self, other: TransitionPath) -> bool:
        """Order by cost, then lexicographically by transition letters."""
        if self.cost != other.cost:
            return self.cost < other.cost
        divergence_depth = self.common_length(other) + 1
        if divergence_depth > min(self.length, other.length):
            return self.length < other.length
        return (
            self.prefix(divergence_depth).last.letter
            < other.prefix(divergence_depth).last.letter
        )

    def moves(self) -> list[Transition]:
        """Return all transitions, from first to last."""
        transitions, path = [], self
        while path.length:
            transitions.append(path.last)
            path = path.ancestors[0]
        return transitions[::-1]


def extend_best_paths(
    paths: dict[int, TransitionPath],
    transitions: Iterable[Transition],
    may_stay: bool = False,
) -> dict[int, TransitionPath]:
    """Return the best path to each state after one more transition (optional if ``may_stay``)."""
    best_paths = dict(paths) if may_stay else {}
    for transition in transitions:
        if transition.source in paths:
            source_path = paths[transition.source]
            current_best = best_paths.get(transition.target)
            if current_best is None:
                best_paths[transition.target] = source_path.then(transition)
            elif source_path.cost + transition.cost <= current_best.cost:
                best_paths[transition.target] = min(
                    current_best, source_path.then(transition)
                )
    return best_paths
