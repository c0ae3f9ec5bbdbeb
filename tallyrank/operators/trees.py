"""Fit any number of pruned gain-ratio decision trees over pattern counts in one job.

The work is divided as in PLANET (Panda et al. 2009). Spark splits the large *upper nodes* with one
aggregation per level. Once a node is small enough, its cases are shuffled to a single task, which grows
and prunes the *subtree* rooted at it. The upper nodes are then pruned using the subtree costs.

A node is identified by its feature tests: patterns with ``pattern & mask = value`` reach it. Its ``path``
lists the tested features from the root down, ``split`` is the feature that it tests next (null at
a leaf), ``negatives`` and ``positives`` are its training weights, and ``label`` is the majority class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.subtrees import (
    TreeOptions,
    grow_subtrees,
    leaf_costs,
    majority,
    encode_routes,
    survives_pruning,
)
from tallyrank.operators.joins import Lookup
from tallyrank.operators.packed_rows import (
    CASE_COLUMNS,
    serialize_table,
    explode_packed_rows,
)
from tallyrank.operators.pattern_index import PatternIndex
from tallyrank.operators.splits import choose_block_splits
from tallyrank.operators.training_sets import (
    TrainingSets,
    iter_block_batches,
    map_nodes,
)
from tallyrank.scratch import checkpoint, fresh_checkpoint

_ROOT = ("0L AS mask", "0L AS value")
_NODE_SCHEMA = "mask bigint, value bigint, path string, split int, negatives double, positives double, label int"
_NODE_COLUMNS = ("mask", "value", "path", "split", "negatives", "positives", "label")
_PIECE_SCHEMA = "cost double, negatives double, positives double, missed double, n_cases bigint, routes binary"
_WHOLE_TREE = {"tree_missed": "missed", "tree_total": "negatives + positives"}
# Paths are encoded as one character per feature, offset from this one. Spark moves strings far faster than arrays.
_PATH_CODE_OFFSET = ord("0")


@dataclass(frozen=True)
class FittedTrees:
    """Pruned trees, one per value of ``keys``, as upper nodes (``crowns``) and materialized subtrees (``pieces``).

    Each subtree row has its class weights, serialized ``nodes``, serialized ``cases`` with ``predicted`` labels,
    and misclassified weight (``missed``). If the subtree was pruned away, ``pruned_to`` is its prediction instead.
    ``routes`` is the `encode_routes` output for its nodes. The full tree's misclassified weight (``tree_missed``)
    and total weight (``tree_total``) appear on every subtree row, and once per tree in ``outcomes``.
    """

    keys: Sequence[str]
    pieces: DataFrame
    outcomes: DataFrame
    crowns: Sequence[DataFrame] = ()

    @property
    def nodes(self) -> DataFrame:
        """The node table, with decoded paths."""
        return decode_paths(self.coded_nodes())

    def where(self, condition: Column) -> FittedTrees:
        """Filter the trees by a ``condition`` on their ``keys``."""
        upper_nodes = [df.where(condition) for df in self.crowns]
        return FittedTrees(
            self.keys,
            self.pieces.where(condition),
            self.outcomes.where(condition),
            upper_nodes,
        )

    def coded_nodes(self, only_leaves: bool = False) -> DataFrame:
        """Return the node table, or only its leaves, with ``path`` in the encoding that `decode_paths` reads."""
        roots = self.pieces.where("pruned_to IS NULL").withColumn(
            "root_path", _encode_path_column("root_path")
        )
        roots = roots.selectExpr(
            *self.keys, "mask AS root_mask", "value AS root_value", "root_path", "nodes"
        )
        absolute_cols = {
            "mask": F.expr("root_mask | mask"),
            "value": F.expr("root_value | value"),
            "path": F.expr("IF(root_path IS NULL, path, concat(root_path, path))"),
        }
        lower = explode_packed_rows(
            roots, "nodes", _NODE_SCHEMA, "split" if only_leaves else None
        ).withColumns(absolute_cols)
        condition = "split IS NULL" if only_leaves else "true"
        upper = (
            df.where(condition).withColumn("path", _encode_path_column("path"))
            for df in self.crowns
        )
        return reduce(
            DataFrame.union,
            (df.select(*self.keys, *_NODE_COLUMNS) for df in (*upper, lower)),
        )


def _encode_path_column(path: str) -> Column:
    return F.expr(
        f"array_join(transform({path}, feature -> char(feature + {_PATH_CODE_OFFSET})), '')"
    )


def _encode_paths(nodes: pa.Table) -> pa.Table:
    paths = nodes["path"].combine_chunks()
    codes = pa.py_buffer((paths.values.to_numpy() + _PATH_CODE_OFFSET).astype(np.uint8))
    encoded = pa.StringArray.from_buffers(
        len(paths), pa.py_buffer(paths.offsets.to_numpy()), codes
    )
    return nodes.set_column(nodes.column_names.index("path"), "path", encoded)


def decode_paths(nodes: DataFrame) -> DataFrame:
    """Decode each ``path`` into an array of features. Column pruning skips this for queries that do not use it."""
    features = f"transform(array_remove(split(path, ''), ''), code -> ascii(code) - {_PATH_CODE_OFFSET})"
    return nodes.withColumn("path", F.expr(features).cast("array<int>"))


def fit_trees(
    counts: DataFrame, by: Sequence[str] = (), options: TreeOptions = TreeOptions()
) -> DataFrame:
    """Fit one pruned tree per group of pattern counts and return the node table."""
    return grow_trees(TrainingSets.of(counts, by), options).nodes.drop("trial_no")


def assign_leaves(
    nodes: DataFrame, patterns: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each distinct pattern with the leaf that it reaches in its group's tree."""
    leaves = nodes.where("split IS NULL").selectExpr(
        *by, "mask", "value", "path", "label AS predicted"
    )
    return PatternIndex.build(patterns, by).matches(leaves)


def grow_trees(sets: TrainingSets, options: TreeOptions) -> FittedTrees:
    """Fit one tree per training set, keeping every subtree within the per-task pattern limit."""
    node_keys = [*sets.keys, "mask", "value"]
    if sets.largest_set <= sets.task_limit:
        # Every tree fits in one task, so the same blocks are reused across boosting trials without a shuffle.
        subtrees = _grow_subtrees(
            sets.packed.selectExpr("*", *_ROOT), node_keys, options
        )
        null_cols = "CAST(NULL AS array<int>) AS root_path", "int(NULL) AS pruned_to"
        subtrees = subtrees.selectExpr(
            "*", *null_cols, *(f"{sql} AS {name}" for name, sql in _WHOLE_TREE.items())
        )
        return FittedTrees(
            sets.keys, subtrees, subtrees.select(*sets.keys, *_WHOLE_TREE)
        )

    splits, blocks = _split_large_nodes(sets, options)
    node_blocks = map_nodes(
        blocks, sets.keys, _to_block, "n_cases bigint, cases array<binary>"
    )
    aggregates = F.expr("sum(n_cases) AS n_cases"), F.expr(
        "flatten(collect_list(cases)) AS cases"
    )
    partitioned = node_blocks.withColumn("_task", F.expr("int(_task)")).repartitionById(
        sets.n_tasks, "_task"
    )
    subtrees = _grow_subtrees(
        partitioned.groupBy("_task", *node_keys).agg(*aggregates), node_keys, options
    )
    subtree_roots = subtrees.where("mask <> 0").select(
        *node_keys, "negatives", "positives", "cost", "missed"
    )
    upper = splits.unionByName(subtree_roots, allowMissingColumns=True).repartition(
        sets.n_cores, *sets.keys
    )
    return _attach_subtrees(
        Lookup.of(_prune_upper_nodes(upper, sets.keys, options), fresh_checkpoint),
        subtrees,
        sets,
    )


def _split_large_nodes(
    sets: TrainingSets, options: TreeOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the upper nodes with their splits, and each block of cases with its tree's subtree roots as ``nodes``.

    The cases are never rewritten. At each level, their blocks are joined with the small table of frontier nodes.
    Each subtree root includes the ``_task`` assigned to grow it.
    """
    keys, limit = sets.keys, sets.task_limit
    children_expr = "stack(2, value, off_patterns, value | shiftleft(1L, split), on_patterns) AS (value, patterns)"

    def coalesce_if_small(nodes: DataFrame, size_bound: Lookup) -> DataFrame:
        # A table small enough to broadcast can be ranked and grouped in one partition, avoiding a shuffle.
        return nodes.coalesce(1) if size_bound.is_small else nodes

    def join_to_blocks(
        nodes: DataFrame, size_bound: Lookup, fields: str = "mask, value"
    ) -> DataFrame:
        nodes_by_tree = nodes.groupBy(*keys).agg(
            F.expr(f"collect_list(struct({fields})) AS nodes")
        )
        return size_bound.bounding(nodes_by_tree).join_to_stored(sets.packed, keys)

    levels, small, nodes, size_bound = (
        [],
        [],
        sets.sizes.rows.selectExpr(*sets.keys, *_ROOT, "patterns"),
        sets.sizes,
    )
    while True:
        if levels or sets.smallest_set <= limit:
            small.append(nodes.where(f"patterns <= {limit}"))
            blocks = join_to_blocks(
                coalesce_if_small(nodes.where(f"patterns > {limit}"), size_bound),
                size_bound,
            )
        else:
            blocks = sets.packed.selectExpr(
                "*", f"array(struct({', '.join(_ROOT)})) AS nodes"
            )
        splits = choose_block_splits(blocks, sets.n_features, keys, options)
        splits = Lookup.of(
            splits,
            fresh_checkpoint,
            n_large=f"count_if(greatest(on_patterns, off_patterns) > {limit})",
        )
        levels.append(splits.rows.drop("on_patterns", "off_patterns"))
        nodes = splits.rows.selectExpr(
            *sets.keys, "mask | shiftleft(1L, split) AS mask", children_expr
        )
        size_bound = replace(
            size_bound, n_bytes=size_bound.n_bytes + 2 * splits.n_bytes
        )
        if not splits.measured["n_large"]:
            break
    roots = sets.with_tasks(
        coalesce_if_small(reduce(DataFrame.union, small, nodes), size_bound),
        [*keys, "mask", "value"],
    )
    return reduce(DataFrame.union, levels), join_to_blocks(
        roots, size_bound, "mask, value, bigint(_task) AS _task"
    )


def _to_block(patterns: np.ndarray, weights: np.ndarray) -> dict[str, list]:
    return {
        "n_cases": [len(patterns)],
        "cases": [serialize_table(pa.table([patterns, *weights.T], CASE_COLUMNS))],
    }


def _pack_by_root(table: pa.Table, n_roots: int) -> pa.Array:
    """Serialize a table into one value per root. The table must be sorted by ``root``."""
    offsets = np.searchsorted(table["root"].to_numpy(), np.arange(n_roots + 1))
    rows = table.drop_columns("root")
    return pa.array(
        [
            serialize_table(rows.slice(start, end - start))
            for start, end in pairwise(offsets)
        ]
    )


def _grow_subtrees(
    packed: DataFrame, node_keys: Sequence[str], options: TreeOptions
) -> DataFrame:
    """Grow, prune and checkpoint each subtree, with its ``cost`` and the columns described in `FittedTrees`."""

    def grow_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, cases in iter_block_batches(batches):
            seeds = (
                blocks[options.seed_column]
                if options.features_per_split
                else np.zeros(len(blocks), np.int64)
            )
            nodes, predicted = grow_subtrees(
                cases,
                np.column_stack([seeds, blocks["mask"], blocks["value"]]),
                options,
            )
            columns = [
                cases.roots,
                cases.patterns,
                *cases.weights.T,
                predicted.astype(np.int8),
            ]
            encoded = _encode_paths(nodes.select(["root", *_NODE_COLUMNS])).sort_by(
                "root"
            )
            routes = np.split(
                encode_routes(encoded),
                np.searchsorted(encoded["root"].to_numpy(), np.arange(1, len(blocks))),
            )
            result = {
                **{name: blocks[name] for name in node_keys},
                **{
                    name: nodes[name][: len(blocks)].combine_chunks()
                    for name in ("cost", "negatives", "positives")
                },
                "missed": np.bincount(
                    cases.roots, np.where(predicted, *cases.weights.T), len(blocks)
                ),
                "n_cases": blocks["n_cases"],
                "routes": pa.array(
                    [subtree_routes.tobytes() for subtree_routes in routes]
                ),
                "nodes": _pack_by_root(encoded, len(blocks)),
                "cases": _pack_by_root(
                    pa.table(columns, ["root", *CASE_COLUMNS, "predicted"]), len(blocks)
                ),
            }
            yield pa.record_batch(result)

    schema = f"{packed.select(*node_keys).schema.toDDL()}, {_PIECE_SCHEMA}, nodes array<binary>, cases array<binary>"
    return checkpoint(packed.mapInArrow(grow_batches, schema))


def _prune_upper_nodes(
    upper_nodes: DataFrame, keys: Sequence[str], options: TreeOptions
) -> DataFrame:
    """Flag whether each upper node and subtree root ``remains``. Pruned nodes inherit their ancestor leaf's ``label``.

    Subtree roots are the rows with a null ``split``. Each tree has about two rows per subtree, so groups are small.
    """

    def prune(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("mask", key=np.bitwise_count, ignore_index=True)
        internal = nodes.dropna(subset="split").astype({"split": int})
        node_index = {
            key: i
            for i, key in enumerate(zip(nodes["mask"], nodes["value"], strict=True))
        }
        children = {
            i: [
                node_index[mask | (1 << split), value | (side << split)]
                for side in (0, 1)
            ]
            for i, mask, value, split in internal[
                ["mask", "value", "split"]
            ].itertuples()
        }

        weights = nodes[["negatives", "positives"]].to_numpy()
        leaf_cost = leaf_costs(weights, options)
        cost = nodes["cost"].to_numpy(copy=True)
        keeps_split = np.array(
            nodes["is_chosen"].eq(True)
            & (np.bitwise_count(nodes["mask"]) < options.max_depth)
        )
        for i, child_indices in reversed(children.items()):
            keeps_split[i] &= survives_pruning(
                leaf_cost[i], cost[child_indices].sum(), options
            )
            cost[i] = cost[child_indices].sum() if keeps_split[i] else leaf_cost[i]

        retained = np.ones(len(nodes), bool)
        label = majority(weights)
        path = [[] for _ in node_index]
        for i, child_indices in children.items():
            for child in child_indices:
                retained[child] = retained[i] and keeps_split[i]
                label[child] = label[child if retained[child] else i]
                path[child] = [*path[i], int(internal["split"][i])]
        split = nodes["split"].astype("Int32").where(keeps_split)
        is_subtree = nodes["split"].isna().to_numpy()
        misclassified = np.where(retained, nodes["missed"], np.where(label, *weights.T))
        totals = {
            "tree_missed": misclassified[is_subtree].sum(),
            "tree_total": weights[is_subtree].sum(),
        }
        return nodes.assign(
            is_piece=is_subtree,
            split=split,
            path=path,
            label=label,
            remains=retained,
            **totals,
        )

    new_fields = "is_piece boolean, path array<int>, label int, remains boolean, tree_missed double, tree_total double"
    return upper_nodes.groupBy(*keys).applyInPandas(
        prune, f"{upper_nodes.schema.toNullable().toDDL()}, {new_fields}"
    )


def _attach_subtrees(
    upper: Lookup, subtrees: DataFrame, sets: TrainingSets
) -> FittedTrees:
    """Attach the retained subtrees to the pruned upper nodes. A subtree without upper nodes is a complete tree."""
    node_keys = [*sets.keys, "mask", "value"]
    outcome_cols = [*sets.keys, *_WHOLE_TREE]
    prune_results = upper.rows.selectExpr(
        *node_keys,
        "path AS root_path",
        "IF(remains, NULL, label) AS pruned_to",
        *_WHOLE_TREE,
    )
    subtrees = subtrees.join(upper.bounding(prune_results).join_side, node_keys, "left")
    outcomes = upper.rows.where("mask = 0").select(*outcome_cols)
    if sets.smallest_set <= sets.task_limit:
        subtrees = subtrees.withColumns(
            {
                name: F.expr(f"coalesce({name}, {sql})")
                for name, sql in _WHOLE_TREE.items()
            }
        )
        outcomes = outcomes.union(subtrees.where("mask = 0").select(*outcome_cols))
    return FittedTrees(
        sets.keys, subtrees, outcomes, [upper.rows.where("remains AND NOT is_piece")]
    )
