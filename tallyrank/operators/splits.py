"""Information gain and gain ratio of every feature, for any number of tree nodes at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.subtrees import (
    ABOVE_MINUS_ONE,
    TOLERANCE,
    TreeOptions,
    best_splits,
    random_feature_key,
)
from tallyrank.operators.training_sets import map_nodes, ensure_training_set

_MEASURES = ("negatives", "positives", "patterns")
_SPLIT_COLUMN_TYPES = {
    "split": "int",
    "is_chosen": "boolean",
    "negatives": "double",
    "positives": "double",
    "on_patterns": "bigint",
    "off_patterns": "bigint",
}


def _feature_counts(counts: DataFrame, n_features: int, by: Sequence[str]) -> DataFrame:
    """Aggregate class weights and pattern counts per group and ``feature``, in total and where the feature is set.

    Pre-aggregating by byte takes one aggregation step per eight features instead of one per feature.
    """
    octets = counts.selectExpr(
        "*", f"explode(sequence(0, {n_features - 1}, 8)) AS first_bit"
    )
    octet_counts = octets.groupBy(
        *by, "first_bit", F.expr("shiftright(pattern, first_bit) & 255 AS octet")
    ).agg(
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(positives) AS positives"),
        F.expr("count(*) AS patterns"),
    )
    # Each group now has at most 256 rows per byte, so all downstream steps can share this single shuffle.
    features = (octet_counts.repartition(*by) if by else octet_counts).selectExpr(
        "*",
        f"explode(sequence(first_bit, least(first_bit + 7, {n_features - 1}))) AS feature",
    )
    return features.groupBy(*by, "feature").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _MEASURES),
        *(
            F.expr(f"sum({name} * getbit(octet, feature - first_bit)) AS on_{name}")
            for name in _MEASURES
        ),
    )


def _add_information_gain(feature_counts: DataFrame) -> DataFrame:
    """Add each feature's branch sizes ``n_on`` and ``n_off``, and its ``gain`` and split ``entropy`` in bits.

    Each contingency table cell is compared with its expected value under independence, which
    preserves precision when one branch is very large.
    """
    contingency = feature_counts.selectExpr(
        "*",
        "negatives - on_negatives AS off_negatives",
        "positives - on_positives AS off_positives",
        "on_negatives + on_positives AS n_on",
        "off_negatives + off_positives AS n_off",
        "double(on_negatives) * off_positives - double(on_positives) * off_negatives AS excess",
    )
    cells = (
        ("on", "negatives", 1),
        ("on", "positives", -1),
        ("off", "negatives", -1),
        ("off", "positives", 1),
    )
    gain = " + ".join(
        f"{branch}_{name} * log1p(greatest({sign} * excess / n_{branch} / {name}, {ABOVE_MINUS_ONE}D))"
        for branch, name, sign in cells
    )
    entropy = "n_on * log1p(n_off / n_on) + n_off * log1p(n_on / n_off)"
    scale = "(n_on + n_off) * ln(2)"
    scored = contingency.selectExpr(
        *feature_counts.columns,
        "n_on",
        "n_off",
        f"IF(excess = 0, 0D, ({gain}) / ({scale})) AS gain",
        f"IF(least(n_on, n_off) > 0, ({entropy}) / ({scale}), NULL) AS entropy",
    )
    return scored.withColumn("gain", F.expr(f"IF(gain >= {TOLERANCE}, gain, 0D)"))


def split_scores(
    counts: DataFrame,
    n_features: int,
    by: Sequence[str] = (),
    options: TreeOptions = TreeOptions(),
) -> DataFrame:
    """Return ``gain``, ``gain_ratio`` and ``is_chosen`` for each group of pattern counts and ``feature``.

    A candidate split has positive gain and at least ``min_cases`` in both branches. Among candidates with
    at least average gain, the highest gain ratio is chosen, with ties broken by lowest feature index.
    """
    return _score_features(
        _feature_counts(ensure_training_set(counts, by), n_features, by), by, options
    )


def choose_block_splits(
    blocks: DataFrame, n_features: int, keys: Sequence[str], options: TreeOptions
) -> DataFrame:
    """Return the split, class weights and per-branch pattern counts for each node in the blocks' ``nodes`` column.

    Each block is aggregated map-side, and the totals are scored as in `split_scores`. A large node with no
    valid split is still split on its most balanced feature, so that no single task processes the whole
    node. This fallback split has ``is_chosen`` set to false and is always removed by pruning.
    """
    node_keys = [*keys, "mask", "value"]
    bit_matrix = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

    def count_features(patterns: np.ndarray, weights: np.ndarray) -> dict[str, list]:
        octets = [patterns >> first_bit & 255 for first_bit in range(0, n_features, 8)]
        octet_counts = np.array(
            [
                [np.bincount(octet, class_weights, 256) for octet in octets]
                for class_weights in (*weights.T.copy(), None)
            ]
        )
        on_counts = (octet_counts @ bit_matrix).reshape(len(_MEASURES), -1)[
            :, :n_features
        ]
        return {"totals": [octet_counts[:, 0].sum(axis=1)], "on": [on_counts.ravel()]}

    def choose_split(block_counts: pa.Table) -> pa.Table:
        totals, on_counts = (
            sum(block_counts[name].to_numpy()).reshape(len(_MEASURES), -1)
            for name in ("totals", "on")
        )
        seed = (
            block_counts[options.seed_column][0].as_py()
            if options.features_per_split
            else 0
        )
        sampling_key = np.array(
            [[seed, block_counts["mask"][0].as_py(), block_counts["value"][0].as_py()]]
        )
        (best_feature,), off_counts = (
            best_splits(totals[:2].T, on_counts[None, :2], sampling_key, options),
            totals - on_counts,
        )
        split = (
            best_feature
            if best_feature >= 0
            else np.minimum(on_counts[2], off_counts[2]).argmax()
        )
        split_values = (
            np.int32(split),
            best_feature >= 0,
            *totals[:2, 0],
            int(on_counts[2, split]),
            int(off_counts[2, split]),
        )
        columns = [
            *block_counts.select(node_keys)[:1].columns,
            *(pa.array(np.array([value])) for value in split_values),
        ]
        return pa.table(columns, [*node_keys, *_SPLIT_COLUMN_TYPES])

    block_counts = map_nodes(
        blocks, keys, count_features, "totals array<double>, `on` array<double>"
    )
    schema = ", ".join(
        [
            block_counts.select(*node_keys).schema.toDDL(),
            *map(" ".join, _SPLIT_COLUMN_TYPES.items()),
        ]
    )
    return block_counts.groupBy(*node_keys).applyInArrow(choose_split, schema)


def _score_features(
    feature_counts: DataFrame, by: Sequence[str], options: TreeOptions
) -> DataFrame:
    scored = _add_information_gain(feature_counts)
    window_sql = f"OVER (PARTITION BY {', '.join(by)})" if by else "OVER ()"
    is_eligible = F.least("n_on", "n_off") > max(
        options.min_cases - TOLERANCE, TOLERANCE
    )
    if options.features_per_split:
        random_key = random_feature_key(
            *(
                F.col(name).cast("bigint")
                for name in (options.seed_column, "mask", "value", "feature")
            )
        )
        sample_rank = F.row_number().over(
            Window.partitionBy(*by).orderBy(~is_eligible, random_key)
        )
        is_eligible &= sample_rank <= options.features_per_split
    scored = scored.withColumn(
        "candidate_gain", F.when((F.col("gain") > 0) & is_eligible, F.col("gain"))
    )
    for column_sql in (
        "gain / entropy AS gain_ratio",
        f"IF(candidate_gain > avg(candidate_gain) {window_sql} - {TOLERANCE}, gain_ratio, NULL) AS eligible_ratio",
        f"IF(eligible_ratio > max(eligible_ratio) {window_sql} - {TOLERANCE}, feature, NULL) AS best_feature",
        f"feature <=> min(best_feature) {window_sql} AS is_chosen",
    ):
        scored = scored.selectExpr("*", column_sql)
    return scored.drop("candidate_gain", "eligible_ratio", "best_feature")
