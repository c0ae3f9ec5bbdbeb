"""Training sets with size statistics for the tree learners, and their partitioning into bounded task inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.subtrees import Cases
from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import schedule_groups, task_index_sql
from tallyrank.operators.packed_rows import pack_cases, deserialize_table
from tallyrank.scratch import checkpoint, write_table
from tallyrank.settings import TASK_PATTERNS

# Batch small groups up to about this many patterns to amortize the overhead of each vectorized call.
_PATTERNS_PER_CALL = 32_768
# A node with at most this many patterns is never worth another distributed pass.
_MIN_TASK_LIMIT = 8192
# Fit large sets in concurrent lanes: one grows subtrees while the other waits on its short upper-node stages.
_LANES = 2


def ensure_training_set(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the pattern counts. If ungrouped, add a zero-weight row so empty input still yields a training set."""
    selected = counts.select(*by, "pattern", "negatives", "positives")
    return (
        selected if by else selected.union(counts.sparkSession.sql("SELECT 0L, 0L, 0L"))
    )


@dataclass(frozen=True)
class TrainingSets:
    """Materialized pattern counts and set sizes, with one set per value of ``by`` and boosting ``trial_no``.

    Each row of ``packed`` is a block of ``n_cases`` serialized ``cases``; a set within `task_limit` is one block.
    After the first trial, blocks come from the previous trial's subtrees and carry ``scales`` for `read_cases`.
    """

    packed: DataFrame
    sizes: Lookup
    by: tuple[str, ...]
    n_patterns: int
    smallest_set: int
    largest_set: int
    n_features: int
    n_cores: int
    n_lanes: int = 1

    @classmethod
    def of(cls, counts: DataFrame, by: Sequence[str] = ()) -> TrainingSets:
        """Build one set per group of ``counts``, ignoring zero-weight patterns. Patterns must be unique per group."""
        weight_exprs = (
            "double(negatives) AS negatives",
            "double(positives) AS positives",
        )
        cases = write_table(
            ensure_training_set(counts, by).selectExpr(
                *by, "1 AS trial_no", "pattern", *weight_exprs
            )
        )
        has_weight = "negatives + positives > 0"
        aggregates = F.expr(f"count_if({has_weight}) AS patterns"), F.expr(
            "max(pattern) AS highest"
        )
        sizes = Lookup.of(
            cases.groupBy(*by, "trial_no").agg(*aggregates),
            n_patterns="sum(patterns)",
            smallest_set="min(patterns)",
            largest_set="max(patterns)",
            n_features="length(bin(max(highest)))",
        )
        cases = cases.where(has_weight)
        if not sizes.measured["smallest_set"]:
            cases = cases.union(
                sizes.rows.where("patterns = 0").selectExpr(
                    *by, "trial_no", "0L", "0D", "0D"
                )
            )
        stats = {name: value or 0 for name, value in sizes.measured.items()}
        sets = cls(
            cases,
            sizes,
            tuple(by),
            n_cores=cases.sparkSession.sparkContext.defaultParallelism,
            **stats,
        )
        set_counts = sizes.bounding(
            sizes.rows.selectExpr(*sets.keys, "patterns AS count")
        )
        packed = pack_cases(cases, sets.keys, set_counts, sets.task_limit).repartition(
            sets.n_tasks
        )
        return replace(
            sets,
            packed=checkpoint(packed) if sets.largest_set > sets.task_limit else packed,
        )

    def by_size(self) -> list[TrainingSets]:
        """Separate sets that fit in one task from larger sets, whose cases are reshuffled for every tree."""
        limit = self.task_limit
        if not self.smallest_set <= limit < self.largest_set:
            return [self]
        large = Lookup.of(
            self.sizes.rows.where(f"patterns > {limit}"), n_patterns="sum(patterns)"
        )
        small = self.with_tasks(
            self.sizes.rows.where(f"patterns <= {limit}"), self.keys
        ).select(*self.keys, "_task")
        small_blocks = self.packed.join(self.sizes.bounding(small).join_side, self.keys)
        large_blocks = self.packed.join(large.join_side, self.keys, "semi")
        large_sets = replace(
            self, sizes=large, smallest_set=limit + 1, **large.measured
        )
        return [
            replace(
                self,
                packed=small_blocks.repartitionById(self.n_tasks, "_task").drop(
                    "_task"
                ),
                largest_set=limit,
            ),
            replace(
                large_sets,
                packed=checkpoint(large_blocks.repartition(large_sets.n_tasks)),
            ),
        ]

    def in_lanes(self) -> list[TrainingSets]:
        """Split large sets into balanced lanes for concurrent fitting, or return one lane if there are too few."""
        has_enough_data = (
            self.sizes.n_rows >= 2 * _LANES
            and self.n_patterns >= self.n_cores * _MIN_TASK_LIMIT
        )
        if self.smallest_set <= self.task_limit or not has_enough_data:
            return [self]
        scheduled = schedule_groups(self.sizes.rows, self.keys, "patterns", _LANES)
        lanes = []
        for lane_no in range(_LANES):
            lane_rows = scheduled.where(
                f"{task_index_sql('_turn', _LANES)} = {lane_no}"
            ).drop("_turn")
            sizes = Lookup.of(lane_rows, n_patterns="sum(patterns)")
            packed = self.packed.join(sizes.join_side, self.keys, "semi")
            lanes.append(
                replace(
                    self, packed=packed, sizes=sizes, n_lanes=_LANES, **sizes.measured
                )
            )
        return lanes

    def with_tasks(self, groups: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign a ``_task`` to each set or node, balancing the number of ``patterns`` across tasks."""
        n_tasks = self.n_tasks
        scheduled = schedule_groups(
            groups, by, f"patterns * {n_tasks} / {self.n_patterns}", n_tasks
        )
        return scheduled.selectExpr(
            *groups.columns, f"{task_index_sql('_turn', n_tasks)} AS _task"
        )

    def next_trial(self, reweighted: DataFrame) -> TrainingSets:
        """Build the next trial's sets from subtrees and their weight ``scales``. Current sizes remain upper bounds."""
        packed = reweighted.selectExpr(
            *self.by, "trial_no + 1 AS trial_no", "n_cases", "cases", "scales"
        )
        sizes = self.sizes.bounding(
            self.sizes.rows.withColumn("trial_no", F.expr("trial_no + 1"))
        )
        return replace(self, sizes=sizes, packed=packed)

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a training set and its tree."""
        return [*self.by, "trial_no"]

    @property
    def task_limit(self) -> int:
        """The maximum number of patterns per task: an even share of the job, capped by a fixed memory bound."""
        fair_share = self.n_patterns * self.n_lanes // self.n_cores
        return min(
            TASK_PATTERNS.of(self.packed.sparkSession), max(fair_share, _MIN_TASK_LIMIT)
        )

    @property
    def n_tasks(self) -> int:
        """The number of tasks to partition the blocks across, always a multiple of the core count."""
        per_task = max(TASK_PATTERNS.of(self.packed.sparkSession), _PATTERNS_PER_CALL)
        return self.n_cores * max(1, round(self.n_patterns / per_task / self.n_cores))


def read_cases(block: dict[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block's patterns and class weights. If it has ``scales``, reweight by prediction correctness.

    Adding and subtracting ``grid`` quantizes the weights so that every sum of them is exact. This makes
    an ensemble independent of the order in which tasks deliver their cases.
    """
    cases = deserialize_table(block["cases"])
    weights = [cases[name].to_numpy() for name in ("negatives", "positives")]
    if scales := block.get("scales"):
        predicted = (
            cases["predicted"].to_numpy()
            if scales["pruned_to"] is None
            else scales["pruned_to"]
        )
        for label in (0, 1):
            scale = np.where(predicted == label, scales["if_right"], scales["if_wrong"])
            weights[label] = weights[label] * scale + scales["grid"] - scales["grid"]
    return cases["pattern"].to_numpy(), np.column_stack(weights)


def iter_block_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Cases]]:
    """Yield batches of consecutive blocks with their cases. A case's root is its block's index in the batch."""
    for batch in batches:
        sizes = batch["n_cases"].to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _PATTERNS_PER_CALL, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            blocks = batch.slice(start, end - start)
            patterns, weights = map(
                np.concatenate, zip(*map(read_cases, blocks.to_pylist()), strict=True)
            )
            roots = np.repeat(np.arange(len(blocks)), sizes[start:end])
            yield blocks, Cases(roots, patterns, weights).where(
                np.lexsort([patterns, roots])
            )


def map_nodes(
    blocks: DataFrame,
    keys: Sequence[str],
    func: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the cases that reach each of a block's ``nodes`` and return the resulting columns.

    Each node has a ``mask`` and a ``value``. Additional fields are passed through; all fields must be bigint.
    """

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (block,) = batch.slice(i, 1).to_pylist()
                patterns, weights = read_cases(block)
                for node in block["nodes"]:
                    if len(
                        matches := np.flatnonzero(
                            patterns & node["mask"] == node["value"]
                        )
                    ):
                        result = pa.record_batch(
                            func(patterns[matches], weights.take(matches, axis=0))
                        )
                        key_batch = batch.select(list(keys)).take(
                            np.full(len(result), i)
                        )
                        node_arrays = [
                            pa.array(np.full(len(result), value))
                            for value in node.values()
                        ]
                        names = [*keys, *node, *result.column_names]
                        yield pa.record_batch(
                            [*key_batch.columns, *node_arrays, *result.columns],
                            names=names,
                        )

    node_schema = blocks.select(*keys, F.inline("nodes")).schema.toNullable().toDDL()
    return blocks.mapInArrow(map_batches, f"{node_schema}, {schema}")
