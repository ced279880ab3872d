"""Repair conversations with the cheapest edits that make user and assistant take turns.

A sound conversation is empty, or has at most one system turn and then pairs of a user's and an
assistant's. The edits that lead to one are the paths through a graph with a layer for each turn and
a node for each state of that grammar. Their initials are the *audit*, and of the cheapest paths the
one with the least audit is taken, so a repair is the same wherever it runs.

Faults are found and edits applied by native expressions; Python sees one small number per turn. A
long conversation is cut into segments. Each is summed up by its best crossing from every state to
every other, and the same search over those summaries tells where it is entered and left.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pagelake.llm.arrays import sizes_to_bounds, build_list_array, build_struct_array
from pagelake.llm.conversations import split_by_length
from pagelake.llm.documents import (
    FieldArrays,
    aggregate_for_skew_join,
    make_text_udf,
    with_struct_fields,
)
from pagelake.llm.path_ranking import Lattices, ShortestPaths
from pagelake.workspace import materialize, materialize_with_metric

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# The states of the grammar, and where the initial of a role leads from each.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
}
_VALID_ROLE_PAIRS = ("su", "ua", "au")

# The arcs of a node, in the order of their letters. Ending a conversation leaves no letter.
_EDIT_CODES = ("", "D", "I", "K", "R")
_FINISH, _DELETE, _INSERT, _KEEP, _REROLE = range(len(_EDIT_CODES))

# A turn's kind is its condition and its role's initial. One more kind stands after the last turn.
_ROLE_CODES = "?sua"
_SOUND, _TRUNCATED, _USELESS = _CONDITIONS = range(3)
_END_KIND = len(_CONDITIONS) * len(_ROLE_CODES)

_TRANSITION_MATRIX_SCHEMA = "crossings array<struct<cost: double, rank: bigint>>"
_PATH_SCHEMA = (
    "cost bigint, steps array<struct<layer: bigint, state: bigint, arc: bigint>>"
)
# The search needs some kilobytes for each layer, and is given this many at a time.
_LAYERS_PER_SLICE = 2**13

_LatticeBuilder = Callable[[pa.Array], Lattices]


@dataclass(frozen=True)
class EditCosts:
    """What each edit costs. Keeping a turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    # Added for a truncated turn that is not deleted.
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "Costs must not be negative, and inserting must not be free"
            )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, turns_per_segment: int = 256
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A turn counts under its first fault: it is ``blank`` if it has only ASCII white space, a
    ``duplicate`` if an earlier one has its role and text, and ``truncated`` unless it ends in
    ``.``, ``!`` or ``?``. The first two must be deleted. Any other is kept, deleted, or given to
    the user or assistant, and an empty turn of either may be inserted. Roles count by initial.

    Returns a row per ``conv_id`` and ``segment``, which mostly ``is_whole``. It has the repaired
    ``turns``, their ``audit`` and ``cost``, the three counts, the missing turn numbers as ``gaps``,
    and the ``illegal`` pairs of neighbouring roles. Segments in order make up their conversation,
    and their length never changes the repair. An inserted turn has a null number.

    A null role or text is empty, and texts of any length are compared whole. Null turn numbers come
    first, ties are ordered by role and text, and a repeated row is a duplicate. The rows without a
    ``conv_id`` are one conversation. An empty table gives no rows.
    """
    if turns_per_segment < 2:
        raise ValueError("turns_per_segment must be at least 2")
    given = turns.select("conv_id", F.col("turn").cast("bigint"), "role", "text")
    given = given.fillna("", ["role", "text"])
    short, long = split_by_length(given, ["turn", "role", "text"], turns_per_segment)
    to_lattices = partial(_build_edit_lattices, costs)

    segments = _build_short_segments(short)
    if long is not None:
        segments = segments.unionByName(
            _build_long_segments(long, to_lattices, turns_per_segment)
        )
    steps = F.col("steps")
    remaining = F.filter(steps, lambda step: step["arc"].isin(_INSERT, _KEEP, _REROLE))
    return with_struct_fields(
        segments, _path(to_lattices, _encode_turn_kinds())
    ).select(
        *("conv_id", "segment", "is_whole"),
        F.transform(remaining, _apply_edit).alias("turns"),
        F.array_join(
            F.transform(steps, lambda s: F.lit([*_EDIT_CODES])[s["arc"]]), ""
        ).alias("audit"),
        *(count.cast("bigint").alias(name) for name, count in _count_faults().items()),
        "cost",
    )


def build_repair_report(
    segments: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """A row per ``conv_id`` of :func:`repair_conversations`, with its totals and whole ``audit``.

    ``repaired_sha256`` covers the repaired turns as ``role:text``, joined by line feeds. SHA-256 is
    sequential, so the segments of a long conversation stream through one task, a batch at a time.
    Given ``expected`` rows, exactly their ids are reported, and one without turns as empty.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    spelled = segments.withColumn("transcript", F.array_join(lines, "\n")).drop("turns")
    whole = spelled.where("is_whole").select(
        "conv_id",
        *METRIC_COLUMNS,
        "audit",
        F.sha2("transcript", 256).alias("repaired_sha256"),
    )
    schema = whole.schema.toNullable()
    parts = spelled.where("NOT is_whole").repartition("conv_id")
    joined = parts.sortWithinPartitions("conv_id", "segment").mapInArrow(
        partial(_merge_segments, to_arrow_schema(schema)), schema
    )
    report = whole.union(joined)
    if expected is None:
        return report
    ids = expected.select(F.col("conv_id").alias("expected")).distinct()
    empty = dict(
        dict.fromkeys(METRIC_COLUMNS, 0),
        audit="",
        repaired_sha256=hashlib.sha256().hexdigest(),
    )
    found = ids.join(report, F.col("expected").eqNullSafe(F.col("conv_id")), "left")
    return found.drop("conv_id").withColumnRenamed("expected", "conv_id").fillna(empty)


def _build_short_segments(turns: DataFrame) -> DataFrame:
    """The segments of short conversations, for which a single shuffle also finds the duplicates."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (
        turns.repartition("conv_id")
        .withColumn("is_repeat", F.row_number().over(same) > 1)
        .groupBy("conv_id", "segment")
        .agg(_collect_classified_turns())
        .withColumns(
            {
                "is_whole": F.lit(True),
                "is_last": F.lit(True),
                **_default_boundary_states(),
            }
        )
        .withColumn("previous", F.lit(None).cast("struct<turn: bigint, role: string>"))
    )


def _build_long_segments(
    turns: DataFrame, to_lattices: _LatticeBuilder, fan_out: int
) -> DataFrame:
    """The segments of long conversations, with their states and the turn before each."""
    content = F.struct("conv_id", F.sha2("role", 256), F.sha2("text", 256))
    keyed = turns.withColumn("content", content)
    firsts = aggregate_for_skew_join(
        keyed, "content", F.min("position").alias("first"), F.count("*").alias("n")
    )
    segments = materialize(
        keyed.join(firsts.where("n > 1"), "content", "left")
        .withColumn("is_repeat", F.col("position") > F.coalesce("first", "position"))
        .groupBy("conversation", "segment")
        .agg(
            _collect_classified_turns(),
            F.bool_or(F.expr("position + 1 = n_turns")).alias("is_last"),
        )
    )
    place = ["conversation", "segment"]
    last = F.element_at("given", -1)
    previous = segments.select(
        "conversation",
        F.col("segment") + 1,
        last.dropFields("text", "is_repeat", "fault"),
    )
    crossings = with_struct_fields(
        segments, _compute_transition_matrix(to_lattices, _encode_turn_kinds())
    ).select(*place, "crossings")
    return (
        segments.join(_resolve_boundary_states(crossings, fan_out), place)
        .join(previous.toDF(*place, "previous"), place, "left")
        .withColumns(
            {"conv_id": F.col("conversation.conv_id"), "is_whole": F.lit(False)}
        )
        .drop("conversation")
    )


def _resolve_boundary_states(crossings: DataFrame, fan_out: int) -> DataFrame:
    """The ``entry`` and ``exit`` of each segment on the best path through its conversation.

    Runs of ``fan_out`` segments are searched at once. If a conversation has several runs, they are
    summed up and routed in their turn, so no step holds more than that many summaries.
    """
    in_order = F.sort_array(F.collect_list(F.struct("segment", "crossings")))[
        "crossings"
    ]
    runs, last_run = materialize_with_metric(
        crossings.groupBy("conversation", F.expr(f"segment DIV {fan_out}").alias("run"))
        .agg(F.flatten(in_order).alias("layers"))
        .withColumnRenamed("run", "segment"),
        F.max("segment"),
    )
    if last_run:
        summed = with_struct_fields(
            runs,
            _compute_transition_matrix(_build_transition_lattices, F.col("layers")),
        ).drop("layers")
        runs = runs.join(
            _resolve_boundary_states(summed, fan_out), ["conversation", "segment"]
        )
    else:
        runs = runs.withColumns(_default_boundary_states())
    steps = F.inline(_path(_build_transition_lattices, F.col("layers"))["steps"])
    return runs.select("conversation", "segment", steps).selectExpr(
        "conversation",
        f"segment * {fan_out} + layer AS segment",
        "state AS entry",
        "arc AS exit",
    )


def _default_boundary_states() -> dict[str, Column]:
    return {"entry": F.lit(_START).cast("bigint"), "exit": F.lit(None).cast("bigint")}


def _collect_classified_turns() -> Column:
    text = F.col("text")
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    turn = F.struct("turn", "role", "text", "is_repeat", fault.alias("fault"))
    return F.sort_array(F.collect_list(turn)).alias("given")


def _encode_turn_kinds() -> Column:
    def kind(turn: Column) -> Column:
        fault = turn["fault"]
        initial = F.rpad(turn["role"], 1, _ROLE_CODES[0])
        condition = F.when(fault == "truncated", _TRUNCATED).when(
            fault.isNull(), _SOUND
        )
        role = F.instr(F.lit(_ROLE_CODES[1:]), initial)
        return condition.otherwise(_USELESS) * len(_ROLE_CODES) + role

    end = F.array_repeat(F.lit(_END_KIND), F.col("is_last").cast("int"))
    return F.concat(F.transform("given", kind), end)


def _apply_edit(step: Column) -> Column:
    given = F.get("given", step["layer"].cast("int"))
    is_new = step["arc"] == _INSERT
    due = F.when(step["state"] == _AFTER_USER, "assistant").otherwise("user")
    return F.struct(
        F.when(~is_new, given["turn"]).alias("turn"),
        F.when(step["arc"] == _KEEP, given["role"]).otherwise(due).alias("role"),
        F.when(is_new, "").otherwise(given["text"]).alias("text"),
    )


def _count_faults() -> dict[str, Column]:
    def over_neighbours(amount: Callable[[Column, Column], Column]) -> Column:
        def of_turn(turn: Column, index: Column) -> Column:
            inner = amount(F.get("given", index - 1), turn)
            return F.when(index == 0, amount(F.col("previous"), turn)).otherwise(inner)

        amounts = F.array_compact(F.transform("given", of_turn))
        return F.aggregate(
            amounts, F.lit(0).cast("bigint"), lambda total, more: total + more
        )

    def missing_numbers(before: Column, turn: Column) -> Column:
        return F.greatest(turn["turn"] - before["turn"] - 1, F.lit(0))

    def is_illegal(before: Column, turn: Column) -> Column:
        initials = F.concat(
            *(F.substring(each["role"], 1, 1) for each in (before, turn))
        )
        return (~initials.isin(*_VALID_ROLE_PAIRS)).cast("bigint")

    def having(fault: str) -> Column:
        return F.size(F.filter("given", lambda turn: turn["fault"] == fault))

    faults = {fault: having(fault) for fault in ("blank", "duplicate", "truncated")}
    gaps = over_neighbours(missing_numbers)
    illegal = over_neighbours(is_illegal)
    return {"gaps": gaps, **faults, "illegal": illegal}


def _compute_transition_matrix(to_lattices: _LatticeBuilder, layers: Column) -> Column:
    """The cost and rank of a graph's best path from every entry to every exit."""

    def summarize(batch: pa.Array) -> FieldArrays:
        paths = ShortestPaths(to_lattices(batch))
        graph = np.repeat(np.arange(len(batch)), len(_STATES) ** 2)
        crossings = build_struct_array(
            cost=paths.costs.ravel(), rank=paths.ranks.ravel()
        )
        return {"crossings": build_list_array(graph, len(batch), crossings)}

    return make_text_udf(summarize, _TRANSITION_MATRIX_SCHEMA, _LAYERS_PER_SLICE)(
        layers
    )


def _path(to_lattices: _LatticeBuilder, layers: Column) -> Column:
    """A graph's best path from its ``entry`` to its ``exit``, or to any if that is null."""

    def search(batch: pa.Array, entries: pa.Array, exits: pa.Array) -> FieldArrays:
        paths = ShortestPaths(to_lattices(batch))
        entries = entries.to_numpy()
        exits = pc.coalesce(exits, pa.array(paths.best_exits(entries))).to_numpy()
        steps = paths.steps(entries, exits)
        return {
            "cost": paths.costs[np.arange(len(batch)), entries, exits].astype(np.int64),
            "steps": build_list_array(
                steps.pop("graph"), len(batch), build_struct_array(**steps)
            ),
        }

    return make_text_udf(search, _PATH_SCHEMA, _LAYERS_PER_SLICE)(
        layers, "entry", "exit"
    )


def _build_edit_lattices(costs: EditCosts, kinds: pa.Array) -> Lattices:
    shape = (_END_KIND + 1, len(_STATES), len(_EDIT_CODES))
    prices = np.full(shape, np.inf)
    heads = np.zeros(shape, np.int64)
    for kind, state in product(range(_END_KIND + 1), _STATES):
        for arc, price, head in _iter_allowed_edits(costs, kind, state):
            prices[kind, state, arc] = price
            heads[kind, state, arc] = head if arc == _INSERT else head + len(_STATES)
    layers = kinds.flatten().to_numpy()
    letters = np.broadcast_to(np.arange(len(_EDIT_CODES)), (len(layers), *shape[1:]))
    return Lattices(prices[layers], heads[layers], letters, _get_list_bounds(kinds))


def _iter_allowed_edits(
    costs: EditCosts, kind: int, state: int
) -> Iterator[tuple[int, int, int]]:
    """Each edit that a state allows at a kind of turn, its cost, and the state that follows."""
    after_due_turn = _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER
    yield _INSERT, costs.insert, after_due_turn
    if kind == _END_KIND:
        if state in (_START, _AFTER_ASSISTANT):
            yield _FINISH, 0, state
        return
    yield _DELETE, costs.delete, state
    condition, role = divmod(kind, len(_ROLE_CODES))
    if condition != _USELESS:
        penalty = costs.truncated if condition == _TRUNCATED else 0
        yield _REROLE, costs.rerole + penalty, after_due_turn
        if _ROLE_CODES[role] in _TRANSITIONS[state]:
            yield _KEEP, penalty, _TRANSITIONS[state][_ROLE_CODES[role]]


def _build_transition_lattices(layers: pa.Array) -> Lattices:
    crossings, side = layers.flatten(), len(_STATES)
    costs, ranks = (
        field.to_numpy().reshape(-1, side, side) for field in crossings.flatten()
    )
    return Lattices.of_crossings(costs, ranks, _get_list_bounds(layers) // side**2)


def _get_list_bounds(lists: pa.Array) -> np.ndarray:
    return sizes_to_bounds(pc.list_value_length(lists).to_numpy())


def _merge_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for segment in segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update((separator + segment["transcript"]).encode())
                separator = "\n"
        joined = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **joined}], schema
        )
