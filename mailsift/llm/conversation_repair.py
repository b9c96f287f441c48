"""Audit conversations and repair their structure with minimum-cost edits.

Turns are globally sorted and split into segments of bounded length, so very long conversations
do not cause partition skew. The edit search uses only a role code and a fault code per turn, not
the text. It finds each segment's best routes (see ``dialogue_grammar``), then chains them for
multi-segment conversations. The result is identical to searching the whole conversation at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mailsift.errors import InputError
from mailsift.llm import dialogue_grammar as grammar
from mailsift.llm.dialogue_grammar import BLANK, DUPLICATE, SOUND, TRUNCATED, EditCosts
from mailsift.llm.texts import WHITESPACE
from mailsift.operators.lookup import Lookup
from mailsift.shipping import ship_package
from mailsift.sources.scratch import stage, stage_large

FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
SENTENCE_ENDS = (".", "!", "?")

_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
# A turn can have two insertions before it and two after it.
_STEPS_PER_TURN = 5


@dataclass(frozen=True)
class RepairedConversations:
    """The audit report and repaired turns returned by ``repair_conversations``.

    ``report`` has one row per ``conv_id``: counts of missing turn numbers between the first and
    last turn (``gaps``), of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    role transitions, plus the repair ``cost`` and the ordered one-letter edit codes (``audit``).

    ``turns`` has the repaired conversations: ``conv_id``, a ``position`` increasing within each,
    ``role``, ``text``, the ``edit`` applied, and the original ``turn`` (null if inserted).
    """

    report: DataFrame
    turns: DataFrame

    def transcript_digests(self) -> DataFrame:
        """Return ``report`` with ``repaired_sha256``, a hash of newline-joined ``role:text`` lines.

        SHA-256 is sequential, so each transcript is streamed through one task in constant memory.
        """
        line = F.concat("role", F.lit(":"), "text").cast("binary").alias("line")
        digests = (
            self.turns.select("conv_id", "position", line)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "position")
            .mapInArrow(_hash_conversations, "digested bigint, digest string")
        )
        join_condition = F.col("conv_id").eqNullSafe(F.col("digested"))
        digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
        return self.report.join(digests, join_condition, "left").select(
            *self.report.columns, digest
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch_turns: int = 4096
) -> RepairedConversations:
    """Repair each conversation in ``turns`` (conv_id, turn, role, text) to be well formed.

    Each turn is assigned the first fault that applies: blank, duplicate (same role and text as an
    earlier turn), or truncated (not ending in one of ``SENTENCE_ENDS``). Turns are kept, relabelled
    as user or assistant, deleted, or inserted with empty text; blank and duplicate turns must be
    deleted. Cost ties are broken by the lexicographically smallest audit string.

    Turns are ordered by ``turn`` (nulls first), then role and text. A null role or text becomes one
    space, rows with a null ``conv_id`` form one conversation, and a repeated row is a duplicate.
    ``gaps`` ignores null turn numbers and is null on 64-bit overflow. Texts may have any length.
    Other columns are ignored, and empty input produces empty output.
    """
    if stretch_turns < 1:
        raise InputError("a stretch needs at least one turn")
    ship_package(turns.sparkSession)
    ordered_df = _order_turns(turns)
    segments = _assign_routes(
        _build_segments(_flag_duplicates(ordered_df), stretch_turns), costs
    )
    return RepairedConversations(
        _build_report(segments), _apply_edits(ordered_df, segments)
    )


def _order_turns(turns: DataFrame) -> DataFrame:
    """Sort turns and add a global ordering id (``place``), role code, fault and content hash."""
    key_cols = (F.col(name).cast("bigint") for name in ("conv_id", "turn"))
    string_cols = (
        F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")
    )
    df = turns.select(*key_cols, *string_cols)
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE.decode())), F.lit(1))
    fault = F.when(last_char == "", BLANK).when(last_char.isin(*SENTENCE_ENDS), SOUND)
    role_code = F.left("role", F.lit(1))
    content = F.concat(F.to_json(F.struct("conv_id", "role")), "text")
    ordered_df = (
        # Salt with the input partition id so that many identical rows do not cause skew.
        df.withColumn("reader", F.spark_partition_id())
        .repartitionByRange(*df.columns, "reader")
        .sortWithinPartitions(*df.columns)
        .select(
            *df.columns,
            F.monotonically_increasing_id().alias("place"),
            F.when(role_code.isin("s", "u", "a"), role_code)
            .otherwise("?")
            .alias("initial"),
            fault.otherwise(TRUNCATED).alias("fault"),
            F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("content"),
        )
    )
    return stage_large(ordered_df, "ordered-turns")


def _flag_duplicates(turns: DataFrame) -> DataFrame:
    duplicates = (
        turns.where(F.col("fault") != BLANK)
        .groupBy("content")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined_df = Lookup.measured(stage(duplicates, "repeated-turns"), "content").attach(
        turns
    )
    is_duplicate = F.col("place") > F.col("first_place")
    return joined_df.withColumn(
        "fault", F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault"))
    )


def _build_segments(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Group turns into segments with role codes, fault codes and partial report metrics."""
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    segments = turns.groupBy("conv_id", F.expr(f"place DIV {stretch_turns:d}")).agg(
        F.min("place").alias("start"),
        F.array_join(sorted_turns.initial, "").alias("initials"),
        F.array_join(sorted_turns.fault, "").alias("faults"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("numbers"),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("start")
    overlaps_previous = F.lag("last_turn").over(conv_window) == F.col("first_turn")
    roles = F.concat_ws(
        "", F.lag(F.right("initials", F.lit(1))).over(conv_window), "initials"
    )
    return segments.select(
        *("conv_id", "start", "initials", "faults", "first_turn", "last_turn"),
        (F.col("numbers") - F.when(overlaps_previous, 1).otherwise(0)).alias("numbers"),
        (
            F.length(roles)
            - 1
            - F.regexp_count(roles, F.lit(_VALID_TRANSITION_PATTERN))
        ).alias("illegal"),
        F.lag("start").over(conv_window).isNull().alias("opens"),
        F.lead("start").over(conv_window).isNull().alias("closes"),
    )


def _assign_routes(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``route`` in the minimum-cost repair of its conversation."""
    routes_type = to_arrow_type(DataType.fromDDL(grammar.ROUTES_SCHEMA))

    @F.arrow_udf(grammar.ROUTES_SCHEMA)
    def find_routes(
        roles: pa.Array, faults: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        # Most conversations share a few patterns, so deduplicate them and search each only once.
        patterns = {}
        columns = (column.to_pylist() for column in (roles, faults, is_first, is_last))
        pattern_ids = [
            patterns.setdefault(pattern, len(patterns)) for pattern in zip(*columns)
        ]
        routes = pa.array(
            [grammar.routes(*pattern, costs) for pattern in patterns], routes_type
        )
        return routes.take(pa.array(pattern_ids, pa.int64()))

    @F.arrow_udf("array<int>")
    def select_routes(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [grammar.select_best_routes(conv.as_py()) for conv in conversations],
            pa.list_(pa.int32()),
        )

    routes_df = segments.withColumn(
        "routes", find_routes("initials", "faults", "opens", "closes")
    )
    routes_df = stage(routes_df, "stretches")
    route_costs = F.expr(
        "transform(routes, it -> struct(it.source, it.target, it.cost))"
    )
    route_costs = route_costs.cast(
        "array<struct<source: int, target: int, cost: bigint>>"
    ).alias("routes")
    choices = (
        routes_df.where("NOT (opens AND closes)")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", route_costs))).alias("own"))
        .select(
            F.col("own.start").alias("start"),
            select_routes("own.routes").alias("choice"),
        )
        .select(F.inline(F.arrays_zip("start", "choice")))
    )
    joined_df = routes_df.join(stage(choices, "route-choices"), "start", "left")
    return joined_df.withColumn("route", F.get("routes", F.zeroifnull("choice")))


def _build_report(segments: DataFrame) -> DataFrame:
    def count_faults(fault: str) -> Column:
        return F.sum(F.regexp_count("faults", F.lit(fault)))

    span = F.max("last_turn").cast("decimal(20, 0)") - F.min("first_turn") + 1
    audits = F.sort_array(
        F.collect_list(F.struct("start", F.col("route.audit").alias("audit")))
    )
    return segments.groupBy("conv_id").agg(
        F.zeroifnull(span - F.sum("numbers")).try_cast("bigint").alias("gaps"),
        *(count_faults(fault).alias(name) for name, fault in FAULTS.items()),
        F.sum("illegal").alias("illegal"),
        F.sum("route.cost").alias("cost"),
        F.array_join(audits.audit, "").alias("audit"),
    )


def _apply_edits(turns: DataFrame, segments: DataFrame) -> DataFrame:
    changes = segments.select("start", F.inline("route.changes"))
    changes = stage(
        changes.selectExpr("start + offset AS place", "steps"), "turn-changes"
    )
    default_steps = F.expr("array(named_struct('edit', 'K', 'role', string(NULL)))")
    steps = F.posexplode(F.coalesce("steps", default_steps)).alias("number", "step")
    return (
        Lookup.measured(changes, "place")
        .attach(turns)
        .select("*", steps)
        .where("step.edit != 'D'")
        .selectExpr(
            "conv_id",
            f"place * {_STEPS_PER_TURN} + number AS position",
            "coalesce(step.role, role) AS role",
            "IF(step.edit = 'I', '', text) AS text",
            "step.edit AS edit",
            "IF(step.edit = 'I', NULL, turn) AS turn",
        )
    )


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash the lines of each conversation, which may span multiple batches."""
    schema = pa.schema({"digested": pa.int64(), "digest": pa.string()})
    hashes = {}

    def flush_digests(conv_ids: list[int | None]) -> pa.RecordBatch:
        digests = [hashes.pop(conv_id).hexdigest() for conv_id in conv_ids]
        return pa.record_batch([conv_ids, digests], schema)

    for batch in batches:
        rows = zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            lines = b"\n".join(line for _, line in group)
            if conv_id in hashes:
                hashes[conv_id].update(b"\n" + lines)
            else:
                hashes[conv_id] = hashlib.sha256(lines)
        yield flush_digests(list(hashes)[:-1])
    yield flush_digests(list(hashes))
