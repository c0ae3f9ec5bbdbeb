"""Local subtree training for nodes that Spark has already split until they fit in a single task.

All nodes in an Arrow batch are grown together, one level at a time. The split criterion matches
`tallyrank.operators.splits`, and subtrees are pruned with C4.5 pessimistic pruning (Quinlan 1993).
Class weights are arrays with one column for the negative and one for the positive class.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyrank.functions.beta import beta_quantile

# Absolute tolerance for comparing gains, ratios, costs and weights.
TOLERANCE = 1e-9
# Keeps log1p finite for an empty cell, whose term is then multiplied by zero.
ABOVE_MINUS_ONE = -1 + 2**-53

_NO_SPLIT = -1
_PRIME = 2**31 - 1
_DIGIT_BITS = {
    width: (np.arange(1 << width)[:, None] >> np.arange(width) & 1).astype(float)
    for width in (4, 8)
}
# Minimum cases per node at which counting whole bytes outweighs the cost of the larger histograms.
_MIN_CASES_FOR_BYTE_DIGITS = 128
# Compute costs in batches whose arrays fit in the CPU cache.
_COSTS_PER_CALL = 16_384


@dataclass(frozen=True)
class TreeOptions:
    """Minimum weight on each side of a split, pruning confidence (None disables pruning) and maximum depth.

    If ``features_per_split`` is set, each node considers a random sample of that many eligible
    features. Sampling is seeded by the value of the grouping column ``seed_column``.
    """

    min_cases: float = 2
    confidence: float | None = 0.25
    max_depth: int = 63
    features_per_split: int | None = None
    seed_column: str = "tree_seed"


def random_feature_key[Numbers](
    seed: Numbers, mask: Numbers, value: Numbers, feature: Numbers
) -> Numbers:
    """Return a feature's per-node random sort key. Pure arithmetic keeps it identical on arrays and Spark columns."""
    state = seed % _PRIME
    for part in (mask, value, feature):
        state = (state * 48_271 + part % _PRIME * 69_621 + 1) % _PRIME
        state = (state * state % _PRIME * state + state) % _PRIME
    return state * 64 + feature


class Cases(NamedTuple):
    """Training patterns and their class weights, each assigned to one of a batch's root nodes."""

    roots: np.ndarray
    patterns: np.ndarray
    weights: np.ndarray

    def where(self, selected: np.ndarray) -> Cases:
        """Return the selected cases."""
        return Cases(*(column[selected] for column in self))


@dataclass
class _Level:
    """The nodes at one depth. The ``i``-th internal node has children ``2i`` and ``2i + 1`` in the next level."""

    weights: np.ndarray
    split: np.ndarray
    cost: np.ndarray | None = None
    keeps_split: np.ndarray | None = None


def leaf_costs(weights: np.ndarray, options: TreeOptions) -> np.ndarray:
    """Estimate pessimistic leaf error counts from class weights, using the upper binomial confidence limit."""
    if options.confidence is None:
        return np.zeros(len(weights))
    # Deduplicate the weight pairs first, since most nodes are small and have the same weights as others.
    pairs, inverse = np.unique(
        np.minimum(*weights.T) + 1j * np.maximum(*weights.T), return_inverse=True
    )
    limits = [
        beta_quantile(
            1 - options.confidence,
            batch.real + 1,
            np.where(batch.imag > 0, batch.imag, 1),
        )
        for batch in np.array_split(pairs, len(pairs) // _COSTS_PER_CALL + 1)
    ]
    return ((pairs.real + pairs.imag) * np.concatenate(limits)).take(inverse)


def survives_pruning(
    leaf_cost: np.ndarray, subtree_cost: np.ndarray, options: TreeOptions
) -> np.ndarray:
    """Return whether each split costs less than the leaf that would replace it. Always true if pruning is disabled."""
    return (leaf_cost - subtree_cost >= TOLERANCE) | (options.confidence is None)


def majority(weights: np.ndarray) -> np.ndarray:
    """Return the weighted majority class, breaking ties in favour of the negative class."""
    return (weights[:, 1] - weights[:, 0] >= TOLERANCE).astype(np.int32)


def feature_count(patterns: np.ndarray) -> int:
    """Return the bit width of the patterns, rounded up to whole bytes."""
    return 8 * max(1, (int(patterns.max(initial=0)).bit_length() + 7) // 8)


def feature_rows(patterns: np.ndarray, n_features: int) -> np.ndarray:
    """Unpack patterns into a binary matrix with one row per feature and one column per pattern."""
    byte_rows = np.ascontiguousarray(
        patterns.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : n_features // 8].T
    )
    bits = (byte_rows[:, None] >> np.arange(8, dtype=np.uint8)[:, None]) & 1
    return bits.reshape(n_features, len(patterns))


def _feature_weights(
    cell: np.ndarray,
    pattern: np.ndarray,
    weight: np.ndarray,
    n_nodes: int,
    n_features: int,
) -> np.ndarray:
    """Sum the weights of set features by node, class and feature, processing four or eight features per pass."""
    width = 8 if len(cell) >= _MIN_CASES_FOR_BYTE_DIGITS * n_nodes else 4
    bin_offset = cell << width
    bin_idx = np.empty_like(cell)
    sums = np.empty((2 * n_nodes, n_features))
    for start in range(0, n_features, width):
        np.add(
            bin_offset,
            (pattern >> start).astype(np.uint8) & (1 << width) - 1,
            out=bin_idx,
        )
        histogram = np.bincount(bin_idx, weight, 2 * n_nodes << width).reshape(
            -1, 1 << width
        )
        np.matmul(histogram, _DIGIT_BITS[width], out=sums[:, start : start + width])
    return sums.reshape(n_nodes, 2, n_features)


def _gain_and_entropy(on: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute information gain and split entropy, in bits, from the class weights on both sides of each split.

    Comparing each cell with its expected count under independence is numerically stable when one side is very large.
    """
    (a, b), (c, d) = on.T, off.T
    n_on = a + b
    n_off = c + d
    determinant = a * d - b * c
    cells = (
        (a, n_on * (a + c)),
        (b, -n_on * (b + d)),
        (c, -n_off * (a + c)),
        (d, n_off * (b + d)),
    )
    gain = sum(
        cell * np.log1p(np.maximum(determinant / margins, ABOVE_MINUS_ONE))
        for cell, margins in cells
    )
    entropy = n_on * np.log1p(n_off / n_on) + n_off * np.log1p(n_on / n_off)
    scale = (n_on + n_off) * np.log(2)
    return gain / scale, entropy / scale


def best_splits(
    totals: np.ndarray, on: np.ndarray, node_keys: np.ndarray, options: TreeOptions
) -> np.ndarray:
    """Select each node's split feature by highest gain ratio among candidates with at least average gain."""
    n_nodes = len(totals)
    size = np.add(*totals.T)
    size_on = on[:, 0] + on[:, 1]
    can_split = (np.minimum(*totals.T) > 0) & (
        np.bitwise_count(node_keys[:, 1]) < options.max_depth
    )
    min_weight = max(options.min_cases - TOLERANCE, TOLERANCE)
    candidates = np.flatnonzero(
        (size_on > min_weight)
        & (size_on < np.where(can_split, size - min_weight, 0)[:, None])
    )
    node = candidates // on.shape[2]
    feature = candidates - node * on.shape[2]
    if options.features_per_split:
        shuffled = np.argsort(
            node << 37 | random_feature_key(*node_keys[node].T, feature)
        )
        sampled = np.sort(
            shuffled[
                np.arange(len(node)) - np.searchsorted(node, node)
                < options.features_per_split
            ]
        )
        node, feature = node[sampled], feature[sampled]
    on_weights = on.take(2 * on.shape[2] * node + feature + [[0], [on.shape[2]]]).T
    gain, entropy = _gain_and_entropy(
        on_weights, totals.T.take(node, axis=1).T - on_weights
    )

    has_gain = gain >= TOLERANCE
    mean_gain = np.bincount(node, gain * has_gain, n_nodes) / np.maximum(
        np.bincount(node, has_gain, n_nodes), 1
    )
    ratio = np.where(
        has_gain & (gain > mean_gain[node] - TOLERANCE), gain / entropy, -1
    )
    best_ratio = np.zeros(n_nodes)
    np.maximum.at(best_ratio, node, ratio)
    is_best = ratio > best_ratio[node] - TOLERANCE
    split_nodes, first_idx = np.unique(node[is_best], return_index=True)
    split = np.full(n_nodes, _NO_SPLIT)
    split[split_nodes] = feature[is_best][first_idx]
    return split


def _grow_levels(
    cases: Cases, node_keys: np.ndarray, options: TreeOptions
) -> tuple[list[_Level], np.ndarray]:
    """Grow the unpruned levels and return them with each case's leaf index into the nodes of all levels.

    Each class weight of a case is routed separately, with a ``cell`` index of ``2 * node + class``.
    """
    n_features = feature_count(cases.patterns)
    nonzero_idx = np.flatnonzero(cases.weights != 0)
    case, weight = nonzero_idx >> 1, cases.weights.take(nonzero_idx)
    cell = 2 * cases.roots.take(case) + (nonzero_idx & 1)
    pattern = cases.patterns.astype(np.min_scalar_type((1 << n_features) - 1)).take(
        case
    )
    on = _feature_weights(cell, pattern, weight, len(node_keys), n_features)
    levels, leaf_idx = [], cases.roots.copy()
    while True:
        totals = (
            np.bincount(cell, weight, 2 * len(node_keys)).astype(float).reshape(-1, 2)
        )
        split = best_splits(totals, on, node_keys, options)
        is_parent = split != _NO_SPLIT
        if not is_parent.all():
            is_active = np.repeat(is_parent, 2).take(cell)
            at_leaf, active = np.flatnonzero(~is_active), np.flatnonzero(is_active)
            leaf_idx[case[at_leaf]] = sum(len(level.split) for level in levels) + (
                cell[at_leaf] >> 1
            )
            case, cell, pattern, weight = (
                array.take(active) for array in (case, cell, pattern, weight)
            )
        levels.append(_Level(totals, split))
        if not is_parent.any():
            return levels, leaf_idx

        off_child_cell = (4 * (np.cumsum(is_parent) - 1)[:, None] + [0, 1]).ravel()
        split_bit = np.repeat(1 << np.maximum(split, 0), 2).astype(pattern.dtype)
        is_on = pattern & split_bit.take(cell) != 0
        cell = off_child_cell.take(cell)
        cell += 2 * is_on.view(np.uint8)
        node_keys = np.repeat(node_keys[is_parent], 2, axis=0)
        node_keys[:, 1] |= np.repeat(1 << split[is_parent], 2)
        node_keys[1::2, 2] |= 1 << split[is_parent]

        # Histogram subtraction: aggregate only the lower-weight child and derive its sibling from the parent.
        parents = np.flatnonzero(is_parent)
        is_on_smaller = 2 * np.add(*on[parents, :, split[parents]].T) < np.add(
            *totals[parents].T
        )
        smaller_child = 2 * np.arange(len(parents)) + is_on_smaller
        is_counted = np.zeros((len(node_keys), 2), bool)
        is_counted[smaller_child] = True
        counted = np.flatnonzero(is_counted.take(cell))
        parent_cell = (
            np.arange(2 * len(parents))
            .reshape(-1, 2)
            .repeat(2, axis=0)
            .take(cell.take(counted))
        )
        on_smaller = _feature_weights(
            parent_cell,
            pattern.take(counted),
            weight.take(counted),
            len(parents),
            n_features,
        )
        on_larger = on.take(parents, axis=0)
        on_larger -= on_smaller
        on = np.empty((len(node_keys), 2, n_features))
        on[smaller_child], on[smaller_child ^ 1] = on_smaller, on_larger


def _prune(levels: list[_Level], options: TreeOptions) -> None:
    """Prune bottom-up, setting each level's ``keeps_split`` flags and subtree ``cost`` in place."""
    costs = leaf_costs(np.concatenate([level.weights for level in levels]), options)
    for level in levels:
        level.cost, costs = np.split(costs, [len(level.split)])
        level.keeps_split = level.split != _NO_SPLIT
    for children, level in pairwise(reversed(levels)):
        parents = np.flatnonzero(level.keeps_split)
        subtree_cost = children.cost.reshape(-1, 2).sum(axis=1)
        keep_split = survives_pruning(level.cost[parents], subtree_cost, options)
        level.keeps_split[parents] = keep_split
        level.cost[parents[keep_split]] = subtree_cost[keep_split]


def _remaining_nodes(
    levels: list[_Level], root: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the retained nodes and labels for all grown nodes. Pruned nodes use their nearest retained ancestor's."""
    mask = np.zeros_like(root)
    value = np.zeros_like(root)
    path = np.zeros((len(root), 0), np.int8)
    retained = np.ones(len(root), bool)
    label = np.zeros(len(root), np.int32)
    chunks, labels = [], []
    for level in levels:
        label = np.where(retained, majority(level.weights), label)
        labels.append(label)
        chunks.append(
            {
                "root": root[retained],
                "mask": mask[retained],
                "value": value[retained],
                "path": path[retained].ravel(),
                "split": np.where(level.keeps_split, level.split, _NO_SPLIT)[retained],
                "negatives": level.weights[retained, 0],
                "positives": level.weights[retained, 1],
                "label": label[retained],
                "cost": level.cost[retained],
            }
        )
        parent = np.repeat(np.flatnonzero(level.split != _NO_SPLIT), 2)
        feature = level.split[parent]
        side = np.arange(len(parent)) % 2
        root = root[parent]
        label = label[parent]
        retained = (retained & level.keeps_split)[parent]
        mask = mask[parent] | (1 << feature)
        value = value[parent] | (side << feature)
        path = np.column_stack([path.take(parent, axis=0), feature.astype(np.int8)])

    nodes = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    path_ends = np.cumsum(np.bitwise_count(nodes["mask"]), dtype=np.int64)
    nodes["path"] = pa.ListArray.from_arrays(
        np.concatenate([[0], path_ends]), nodes["path"]
    )
    nodes["split"] = pa.array(
        nodes["split"], pa.int32(), mask=nodes["split"] == _NO_SPLIT
    )
    return pa.table(nodes), np.concatenate(labels)


def grow_subtrees(
    cases: Cases, root_places: np.ndarray, options: TreeOptions
) -> tuple[pa.Table, np.ndarray]:
    """Grow and prune a subtree below each root that has cases; return the nodes and each case's prediction.

    Each row of ``root_places`` is a root's node key: (tree seed, mask, value). Nodes are returned in
    level order. Their ``mask``, ``value`` and ``path`` include only the tests below their ``root``.
    """
    roots, root_idx = np.unique(cases.roots, return_inverse=True)
    levels, leaf_idx = _grow_levels(
        cases._replace(roots=root_idx), root_places[roots], options
    )
    _prune(levels, options)
    nodes, labels = _remaining_nodes(levels, roots)
    return nodes, labels[leaf_idx]


def encode_routes(nodes: pa.Table) -> np.ndarray:
    """Encode each `grow_subtrees` node as one byte: its split feature, or the bitwise complement of a leaf's label."""
    split = nodes["split"].fill_null(_NO_SPLIT).to_numpy()
    return np.where(split == _NO_SPLIT, ~nodes["label"].to_numpy(), split).astype(
        np.int8
    )


def predict_from_routes(routes: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Predict each pattern's label by traversing one subtree, encoded in level order by `encode_routes`."""
    off_child = 2 * np.cumsum(routes >= 0) - 1
    labels = np.empty(len(patterns), np.int64)
    pending, node = np.arange(len(patterns)), np.zeros(len(patterns), np.int64)
    while len(pending):
        code = routes.take(node)
        if len(at_leaf := np.flatnonzero(code < 0)):
            labels[pending.take(at_leaf)] = ~code.take(at_leaf)
            active = np.flatnonzero(code >= 0)
            pending, node, code, patterns = (
                array.take(active) for array in (pending, node, code, patterns)
            )
        node = off_child.take(node) + (patterns >> code & 1)
    return labels
