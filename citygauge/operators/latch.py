"""Stateful evaluation where each result depends on earlier ones, which window functions can't express.

A latch is a single numeric state per series. Each sample supplies a few rules of the form "if the
state is in this interval, set it to that value". Throttling, suspect windows and last-good-value
holds all take this form, and `run_latch` reports which rule fired for each sample.

Large series are still processed in parallel with exact results. A chunk's state transition is a
step function of its start state. A backward pass computes that function for all chunks in parallel.
Composing the functions gives each chunk's start state, and a forward pass then evaluates the rules.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygauge.operators.series import Series

# The state before any rule has fired, and the exclusive upper bound that matches only that state.
EMPTY = -np.inf
ABOVE_EMPTY = np.nextafter(EMPTY, 0)


class LatchRule(NamedTuple):
    """A rule that sets the state to `value` if `applies` is true and ``low <= state < high``.

    Each field is either a scalar or an array with one element per sample.
    """

    low: np.ndarray | float
    high: np.ndarray | float
    value: np.ndarray | float
    applies: np.ndarray | bool = True


class Latch(NamedTuple):
    """The definition of a latch.

    `rules` maps a record batch to the sample count of each row (at least one) and the rules to
    evaluate in order on each sample. `reads` lists its input columns. `highest` is a SQL
    expression for the maximum state that a row can set.
    """

    rules: Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence[LatchRule]]]
    reads: Sequence[str]
    highest: str


class PacketSamples:
    """The samples in a batch of packets, flattened into arrays for building rules."""

    def __init__(self, packets: pa.RecordBatch):
        self._packets = packets
        entries = packets["entries"].flatten()
        self.sizes = packets["entries"].value_lengths().to_numpy()
        self.time_ms = entries.field("time_ms").to_numpy()
        self.v = pc.list_element(entries.field("vals"), 0).to_numpy()

    def of_packet(self, column: str) -> np.ndarray:
        """Repeat a packet-level double column once per sample. Nulls become NaN."""
        return np.repeat(
            self._packets[column].to_numpy(zero_copy_only=False), self.sizes
        )


def run_latch(df: DataFrame, series: Series, latch: Latch) -> DataFrame:
    """Add ``fired``, an array with each sample's last fired rule (1-based), or 0 if none fired."""
    df = series.chunked(df)
    is_chunk_start = F.row_number().over(series.window()) == 1
    ordered_df = series.in_tasks(df).withColumn("_opens", is_chunk_start)
    if series.is_cut:
        start_states_df = _compute_chunk_start_states(
            series.of_cut_keys(df), series, latch
        )
        ordered_df = ordered_df.join(
            F.broadcast(start_states_df), series.groups, "left"
        )
        ordered_df = ordered_df.withColumn("_start", F.coalesce("_start", F.lit(EMPTY)))
    else:
        ordered_df = ordered_df.withColumn("_start", F.lit(EMPTY))
    ordered_df = ordered_df.sortWithinPartitions(*series.groups, *series.order)
    input_cols = ["_opens", "_start", *latch.reads]

    def evaluate_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _evaluate_rules(
            latch,
            (pa.record_batch(list(columns), names=input_cols) for columns in batches),
        )

    # Only the rules' input columns are sent to Python. Each row's result depends on the preceding
    # rows, so the UDF is marked nondeterministic to stop Catalyst from pushing filters past it.
    fired = F.arrow_udf(evaluate_batches, "array<tinyint>").asNondeterministic()(
        *input_cols
    )
    return ordered_df.withColumn("fired", fired).drop(
        "_opens", "_start", series.cuts.column
    )


def _compute_chunk_start_states(
    df: DataFrame, series: Series, latch: Latch
) -> DataFrame:
    """Compute the latch state at the start of each chunk."""
    groups = series.groups
    chunk_col = series.cuts.column
    df = df.select(*dict.fromkeys([*groups, *series.order, *latch.reads]))
    transitions_df = (
        series.max_before(df, _ceiling=F.expr(latch.highest))
        .withColumn("_ceiling", F.expr(f"double(greatest(_ceiling, {latch.highest}))"))
        .withColumn("_opens", F.row_number().over(series.window()) == 1)
        .sortWithinPartitions(*groups, *map(F.desc, series.order))
        .mapInArrow(
            partial(_summarize_chunks, latch, groups),
            _extend_schema(
                df.select(groups), "edges array<double>, ends array<double>"
            ),
        )
    )
    is_first_chunk = (
        F.row_number().over(Window.partitionBy(*series.keys).orderBy(chunk_col)) == 1
    )
    return (
        transitions_df.withColumn("_opens", is_first_chunk)
        .sortWithinPartitions(groups)
        .mapInArrow(
            partial(_propagate_chunk_states, groups),
            _extend_schema(df.select(groups), "_start double"),
        )
    )


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(fields_ddl).fields)


class _RuleSteps(NamedTuple):
    """The applicable rules of a batch, flattened in evaluation order."""

    row: np.ndarray
    sample: np.ndarray
    rule: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray


def _flatten_rules(sample_counts: np.ndarray, rules: Sequence[LatchRule]) -> _RuleSteps:
    sample_to_row = np.repeat(np.arange(len(sample_counts)), sample_counts)
    low, high, value, applies = (
        np.column_stack(
            [np.broadcast_to(values, len(sample_to_row)) for values in field]
        )
        for field in zip(*rules)
    )
    sample_idx, rule_idx = active_idx = np.nonzero(applies & (low < high))
    step_fields = (values[active_idx].astype(float) for values in (low, high, value))
    return _RuleSteps(sample_to_row[sample_idx], sample_idx, rule_idx, *step_fields)


class ChunkTransition:
    """The state transition of a sequence of rules, as a step function of the start state.

    A start state from ``edges[i]`` up to the next edge maps to ``ends[i]``; None means unchanged.
    """

    def __init__(
        self, edges: Sequence[float] = (EMPTY,), ends: Sequence[float | None] = (None,)
    ):
        self.edges = list(edges)
        self.ends = list(ends)

    def __call__(self, start: float) -> float:
        end = self.ends[bisect_right(self.edges, start) - 1]
        return start if end is None else end

    def prepend(self, low: float, high: float, value: float) -> None:
        """Add a rule to the start of the sequence."""
        first = bisect_left(self.edges, low)
        last = bisect_right(self.edges, high)
        self.ends[first:last] = self(value), self.ends[last - 1]
        self.edges[first:last] = low, high
        for idx in (first + 1, first):
            if idx and self.ends[idx] == self.ends[idx - 1]:
                del self.edges[idx], self.ends[idx]

    def forget_above(self, max_state: float) -> None:
        """Prune unreachable start states above `max_state` to keep the step function small."""
        cutoff = bisect_right(self.edges, max_state)
        del self.edges[cutoff:], self.ends[cutoff:]


def _evaluate_rules(
    latch: Latch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Array]:
    """Run the forward pass, evaluating the rules on each sample in a partition's sorted chunks."""
    state = EMPTY
    for batch in batches:
        sample_counts, rules = latch.rules(batch)
        offsets = np.append(0, np.cumsum(sample_counts))
        # Rule 0 resets the latch to the chunk's start state before the chunk's first sample.
        is_chunk_start = np.zeros(offsets[-1], bool)
        is_chunk_start[offsets[:-1]] = batch["_opens"].to_numpy(zero_copy_only=False)
        reset_rule = LatchRule(
            EMPTY,
            np.inf,
            np.repeat(batch["_start"].to_numpy(), sample_counts),
            is_chunk_start,
        )
        steps = _flatten_rules(sample_counts, [reset_rule, *rules])
        fired_mask = steps.low == EMPTY
        for step, has_fired, state in iter_significant_steps(
            steps.low, steps.high, steps.value, state
        ):
            fired_mask[step] = has_fired
        fired = np.zeros(offsets[-1], np.int8)
        np.maximum.at(
            fired, steps.sample[fired_mask], steps.rule[fired_mask].astype(np.int8)
        )
        yield pa.ListArray.from_arrays(offsets, fired)


def iter_significant_steps(
    low: np.ndarray, high: np.ndarray, value: np.ndarray, state: float
) -> Iterator[tuple[int, bool, float]]:
    """Apply steps to `state`, yielding ``(index, has_fired, new_state)`` for each significant one.

    Skips steps that leave an empty latch empty, and unconditional steps that are immediately
    overwritten by another unconditional step. A skipped step fires if its `low` is `EMPTY`.
    """

    def find_next_indices(mask: np.ndarray) -> memoryview:
        indices = np.where(np.append(mask, True), np.arange(len(low) + 1), len(low))
        return memoryview(np.minimum.accumulate(indices[::-1])[::-1].copy())

    is_unconditional = (low == EMPTY) & (high == np.inf)
    next_initializing = find_next_indices((low == EMPTY) & (value != EMPTY))
    next_effective = find_next_indices(
        ~(is_unconditional & np.append(is_unconditional[1:], False))
    )
    lows = memoryview(low)
    highs = memoryview(high)
    values = memoryview(value)
    step = 0
    while (
        step := next_effective[next_initializing[step] if state == EMPTY else step]
    ) < len(low):
        if has_fired := lows[step] <= state < highs[step]:
            state = values[step]
        yield step, has_fired, state
        step += 1


def _summarize_chunks(
    latch: Latch, groups: list[str], newest_first: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the backward pass, yielding one `ChunkTransition` row per chunk in a partition."""
    double_list_type = pa.list_(pa.float64())
    transition = ChunkTransition()
    for batch in newest_first:
        steps_by_row = _simplify_steps(_flatten_rules(*latch.rules(batch)))
        max_states = batch["_ceiling"].to_numpy().tolist()
        for row_idx, is_chunk_start in enumerate(
            batch["_opens"].to_numpy(zero_copy_only=False).tolist()
        ):
            for step in reversed(steps_by_row[row_idx]):
                transition.prepend(*step)
            transition.forget_above(max_states[row_idx])
            if is_chunk_start:
                summary = batch.select(groups).slice(row_idx, 1)
                summary = summary.append_column(
                    "edges", pa.array([transition.edges], double_list_type)
                )
                yield summary.append_column(
                    "ends", pa.array([transition.ends], double_list_type)
                )
                transition = ChunkTransition()


def _simplify_steps(steps: _RuleSteps) -> dict[int, list[list[float]]]:
    """Reduce each row's steps to a shorter, equivalent list.

    Drops no-op steps and merges adjacent steps that differ only in `high`.
    """
    changes_state = (steps.low != steps.value) | (
        steps.high > np.nextafter(steps.value, np.inf)
    )
    merge_keys = np.column_stack([steps.row, steps.low, steps.value])[changes_state]
    is_run_start = np.ones(len(merge_keys), bool)
    is_run_start[1:] = (merge_keys[1:] != merge_keys[:-1]).any(axis=1)
    highs = np.maximum.reduceat(steps.high[changes_state], np.flatnonzero(is_run_start))
    steps_by_row = defaultdict(list)
    for (row_idx, low, value), high in zip(
        merge_keys[is_run_start].tolist(), highs.tolist()
    ):
        steps_by_row[int(row_idx)].append([low, high, value])
    return steps_by_row


def _propagate_chunk_states(
    groups: list[str], effects: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply each key's chunk transitions in order, recording the start state of each chunk."""
    state = EMPTY
    for batch in effects:
        start_states = []
        for is_first_chunk, edges, ends in zip(
            batch["_opens"], batch["edges"], batch["ends"]
        ):
            start_states.append(EMPTY if is_first_chunk.as_py() else state)
            state = ChunkTransition(edges.as_py(), ends.as_py())(start_states[-1])
        yield batch.select(groups).append_column(
            "_start", pa.array(start_states, pa.float64())
        )
