"""Distributed corpus-wide counting of high-cardinality keys, joined back to the source rows.

Rows are hash-partitioned into *blocks* of a few megabytes. Each block pre-aggregates its keys and
sends them, sorted and delta-encoded, to *shards* that each own a key range. A shard sums the
partial counts and returns the totals to each block in request order. Each key costs a few bytes
instead of a full row, and even a hot key reaches its shard only once per block.

With more shards than ``FAN_OUT``, a block would have only a few keys per shard. It then sends wider
ranges to intermediate *relays*, each of which merges and forwards one range from many blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    build_binary_column,
    sizes_to_offsets,
    flatten_binary_column,
    find_run_offsets,
    run_sums,
)
from mailsift.llm.worker_memory import release_memory
from mailsift.shipping import ship_package

BLOCK_BYTES = 6 << 20
SHARD_KEYS = 1 << 20
FAN_OUT = 1 << 14

_GROUPS_PER_TASK = 16
_QUESTIONS = (
    "block bigint, shard bigint, keys binary, counts binary, tails binary, slots binary"
)
_ANSWERS = "asker bigint, shard bigint, totals binary, slots binary"


@dataclass(frozen=True)
class KeyCounts:
    """A block's partial counts: its keys in ascending order and the frequency of each.

    ``tails`` extends each key by another 64 bits. ``slots`` are ascending, caller-defined
    numbers that are returned unchanged with the totals.
    """

    keys: np.ndarray
    counts: np.ndarray
    tails: np.ndarray | None = None
    slots: np.ndarray | None = None


@dataclass(frozen=True)
class GlobalCounts:
    """The counts of a block's keys summed over all blocks, plus any slots it supplied."""

    counts: np.ndarray
    slots: np.ndarray


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column, partitioned into blocks. A query's passes share one shuffle."""

    rows: DataFrame
    row_count: int
    text_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
        """Measure ``rows`` and hash-partition them into blocks of about ``block_bytes``."""
        spark = rows.sparkSession
        ship_package(spark)
        size_aggs = F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
        row_count, text_bytes = rows.agg(*size_aggs).first()
        min_blocks = math.ceil((text_bytes + 64 * row_count) / block_bytes)
        num_blocks = max(min_blocks, 2 * spark.sparkContext.defaultParallelism)
        blocks_df = rows.withColumn("block", F.pmod(F.xxhash64("*"), F.lit(num_blocks)))
        return cls(
            _repartition_by_key(blocks_df, "block", num_blocks), row_count, text_bytes
        )

    def tally(
        self,
        count: Callable[..., KeyCounts],
        key_space: int,
        expected_keys: float,
        given: DataFrame | None = None,
        ceiling: int | None = None,
    ) -> DataFrame:
        """Sum the per-block results of ``count``, for use as ``given`` in a later pass.

        Keys must be uniformly distributed below ``key_space``. ``count`` receives the block's
        rows, plus its ``GlobalCounts`` from an earlier tally if ``given`` is set. Totals are
        capped at ``ceiling``.
        """
        ranges = _KeyRanges(
            1, key_space, max(math.ceil(expected_keys / SHARD_KEYS), 16)
        ).finer()

        def build_requests(rows: pa.Table, *totals: GlobalCounts) -> pa.Table:
            release_memory()
            return _questions(rows["block"][0].as_py(), count(rows, *totals), ranges)

        if given is None:
            requests_df = self.rows.groupBy("block").applyInArrow(
                lambda rows: build_requests(rows), _QUESTIONS
            )
        else:
            requests_df = self.apply(build_requests, given, _QUESTIONS)
        return _resolve_count_requests(requests_df, ranges, ceiling)

    def apply(
        self,
        func: Callable[[pa.Table, GlobalCounts], pa.Table],
        given: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows (in arbitrary order) and its totals from ``given``."""
        cogrouped = self.rows.groupBy("block").cogroup(given.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda rows, responses: func(rows, _decode_totals(responses)), schema
        )


@dataclass(frozen=True)
class _KeyRanges:
    """The key space split into ``count`` ranges of equal ``width``, with ``shards`` shards each."""

    count: int
    width: int
    shards: int

    def finer(self) -> _KeyRanges:
        num_splits = min(self.shards, FAN_OUT)
        return _KeyRanges(
            self.count * num_splits,
            -(-self.width // num_splits),
            -(-self.shards // num_splits),
        )


def _resolve_count_requests(
    requests_df: DataFrame, ranges: _KeyRanges, ceiling: int | None
) -> DataFrame:
    def sum_counts(requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests)
        return merged.answers(merged.counts.counts.clip(0, ceiling))

    if ranges.shards == 1:
        shards = _repartition_by_key(requests_df, "shard", ranges.count).groupBy(
            "shard"
        )
        return shards.applyInArrow(sum_counts, _ANSWERS)
    subranges = ranges.finer()

    def forward_requests(requests: pa.Table) -> pa.Table:
        return _questions(
            requests["relay"][0].as_py(), _MergedRequests(requests).counts, subranges
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(requests).answers(_decode_totals(responses).counts)

    relay_id = F.col("shard") * ranges.shards + F.col("block") % ranges.shards
    relays = _repartition_by_key(
        requests_df.withColumn("relay", relay_id), "relay", ranges.count * ranges.shards
    )
    relays = relays.groupBy("relay")
    responses_df = _resolve_count_requests(
        relays.applyInArrow(forward_requests, _QUESTIONS), subranges, ceiling
    )
    return relays.cogroup(responses_df.groupBy("asker")).applyInArrow(
        route_responses, _ANSWERS
    )


def _repartition_by_key(rows: DataFrame, key: str, num_groups: int) -> DataFrame:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(min(shuffle_partitions, num_groups), num_groups // _GROUPS_PER_TASK), key
    )


def _questions(block: int, key_counts: KeyCounts, ranges: _KeyRanges) -> pa.Table:
    shard_ids = (key_counts.keys // np.uint64(ranges.width)).view(np.int64)
    offsets = find_run_offsets(shard_ids)
    tails = slots = pa.repeat(pa.scalar(b""), len(offsets) - 1)
    if key_counts.tails is not None:
        tails = build_binary_column(key_counts.tails.view(np.uint8), 8 * offsets)
    if key_counts.slots is not None:
        slots = _delta_encode(key_counts.slots, offsets)
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block),
            "shard": shard_ids[offsets[:-1]],
            "keys": _delta_encode(key_counts.keys, offsets),
            "counts": _encode_varints(key_counts.counts, offsets),
            "tails": tails,
            "slots": slots,
        }
    )


class _MergedRequests:
    """Count requests for one key range, merged into ``counts`` with one entry per distinct key."""

    def __init__(self, requests: pa.Table):
        keys, self._bounds = _delta_decode(requests["keys"])
        counts, _ = _decode_varints(requests["counts"])
        tails = flatten_binary_column(requests["tails"])[0].view(np.uint64)
        sort_keys = (tails, keys) if len(tails) else (keys,)
        self._questions = requests
        self._order = np.lexsort(sort_keys)
        self._runs = find_run_offsets(*(column[self._order] for column in sort_keys))
        first_indices = self._order[self._runs[:-1]]
        sums = run_sums(counts[self._order], self._runs)
        self.counts = KeyCounts(
            keys[first_indices], sums, tails[first_indices] if len(tails) else None
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response row per request from the totals of the distinct keys."""
        request_totals = np.empty(len(self._order), np.uint64)
        request_totals[self._order] = np.repeat(totals, np.diff(self._runs))
        return pa.table(
            {
                "asker": self._questions["block"],
                "shard": self._questions["shard"],
                "totals": _encode_varints(request_totals, self._bounds),
                "slots": self._questions["slots"],
            }
        )


def _decode_totals(responses: pa.Table) -> GlobalCounts:
    if not responses.num_rows:
        return GlobalCounts(np.zeros(0, np.int64), np.zeros(0, np.int64))
    responses = responses.sort_by("shard")
    counts, _ = _decode_varints(responses["totals"])
    slots, _ = _delta_decode(responses["slots"])
    return GlobalCounts(counts.view(np.int64), slots.view(np.int64))


def _encode_varints(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    """Encode each run as base-128 varints, setting the high bit on all but a value's last byte."""
    values = values.astype(np.uint64, copy=False)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return build_binary_column(data, byte_offsets[run_offsets])


def _decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_binary_column(column)
    last_byte_indices = np.flatnonzero(data < 128)
    values = data[last_byte_indices].astype(np.uint64)
    sizes = np.diff(last_byte_indices, prepend=-1)
    for lookback in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > lookback)
        values[pending] = (
            values[pending] << 7 | data[last_byte_indices[pending] - lookback] & 127
        )
    return values, np.searchsorted(last_byte_indices, byte_offsets)


def _delta_encode(values: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    deltas = np.diff(values, prepend=values[:1])
    deltas[run_offsets[:-1]] = values[run_offsets[:-1]]
    return _encode_varints(deltas, run_offsets)


def _delta_decode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, run_offsets = _decode_varints(column)
    prefix_sums = np.zeros(len(deltas) + 1, np.uint64)
    np.cumsum(deltas, out=prefix_sums[1:])
    return (
        prefix_sums[1:]
        - np.repeat(prefix_sums[run_offsets[:-1]], np.diff(run_offsets)),
        run_offsets,
    )
