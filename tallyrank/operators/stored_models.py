"""Scoring with externally trained trees and rule sets stored as tables.

Models are not assumed to be well formed. A tree may have multiple roots, predictions on internal nodes,
missing parents or cycles. A condition that references an unknown feature or contains a null never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.subtrees import TOLERANCE
from tallyrank.operators.joins import Lookup
from tallyrank.operators.pattern_index import PatternIndex
from tallyrank.scratch import materialize_with_metrics, write_table
from tallyrank.settings import get_shuffle_partitions


def _required_bits_sql(features: Sequence[str], prefix: str, bit: int) -> str:
    """Build SQL for the bitmask of features that a condition requires to equal ``bit``.

    An invalid condition requires every feature to be both 0 and 1, so it never matches.
    """
    position = (
        f"array_position(array({', '.join(map(repr, features))}), {prefix}feature)"
    )
    is_valid = f"{position} > 0 AND {prefix}feature_value IN (0, 1)"
    return f"IF({is_valid}, shiftleft(bigint({prefix}feature_value = {bit}), int({position}) - 1), -1L)"


def _to_conditions(required_bits: DataFrame) -> DataFrame:
    """Convert the ``zeros`` and ``ones`` bitmasks to ``mask`` and ``value``, dropping contradictory rows."""
    satisfiable = required_bits.where("zeros & ones = 0")
    return satisfiable.selectExpr("*", "zeros | ones AS mask", "ones AS value").drop(
        "zeros", "ones"
    )


def get_prediction_nodes(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the reachable nodes that predict a ``party``, with their path conditions as ``mask`` and ``value``.

    Uses pointer jumping: in each iteration, a node inherits the conditions and ancestor of its current
    ancestor. This doubles the path length covered, so the iteration count is logarithmic in the tree depth.
    """
    bitmask_exprs = (
        f"IF(parent_id IS NULL, 0L, {_required_bits_sql(features, '', bit)}) AS {name}"
        for bit, name in enumerate(("zeros", "ones"))
    )
    node_columns = ("node_id", "model_name", "trial_no", "trial_weight", "leaf_party")
    paths = nodes.selectExpr(*node_columns, "parent_id AS ancestor", *bitmask_exprs)
    n_unresolved = None
    while True:
        ancestors = paths.select("node_id", "ancestor", "zeros", "ones")
        ancestors = ancestors.toDF("ancestor", "next", "zeros_above", "ones_above")
        extended_paths = paths.join(ancestors, "ancestor").selectExpr(
            *node_columns,
            "next AS ancestor",
            "zeros | zeros_above AS zeros",
            "ones | ones_above AS ones",
        )
        paths, metrics = materialize_with_metrics(
            paths.where("ancestor IS NULL").union(extended_paths),
            write_table,
            n_open="count(ancestor)",
        )
        # If an iteration resolves no nodes to a root, the remaining ones belong to or descend from a cycle.
        if metrics["n_open"] in (0, n_unresolved):
            break
        n_unresolved = metrics["n_open"]
    prediction_nodes = paths.where("ancestor IS NULL AND leaf_party IS NOT NULL").drop(
        "node_id", "ancestor"
    )
    return _to_conditions(prediction_nodes.withColumnRenamed("leaf_party", "party"))


def _match_conditions(conditions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join conditions to matching patterns, repartitioning first because model tables are small but costly to match."""
    return PatternIndex.build(patterns).matches(
        conditions.repartition(get_shuffle_partitions(patterns.sparkSession))
    )


def _select_majority_class(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select each group's ``party`` with the highest ``total`` and sum ``n_votes``. Ties break by ascending party."""
    max_total = F.max("total").over(Window.partitionBy(*by))
    candidates = totals.withColumn(
        "contender",
        F.when(F.col("total") >= max_total - TOLERANCE, F.struct("party", "total")),
    )
    predictions = candidates.groupBy(*by).agg(
        F.expr("min(contender) AS winner"), F.expr("int(sum(n_votes)) AS n_votes")
    )
    return predictions.selectExpr(
        *by, "winner.party AS predicted", "winner.total AS winning_weight", "n_votes"
    )


def tree_predictions(
    nodes: DataFrame, patterns: DataFrame, features: Sequence[str]
) -> DataFrame:
    """For each distinct pattern and model, predict the party whose matching nodes have the most trial weight."""
    matched = _match_conditions(get_prediction_nodes(nodes, features), patterns)
    totals = matched.groupBy("pattern", "model_name", "party").agg(
        F.expr("sum(trial_weight) AS total"), F.expr("count(*) AS n_votes")
    )
    return _select_majority_class(totals, ["pattern", "model_name"])


def rule_predictions(
    rules: DataFrame, patterns: DataFrame, features: Sequence[str]
) -> DataFrame:
    """For each distinct pattern and model, predict the party whose matching rules have the highest total confidence.

    Default rules (those with an empty condition list) apply only when no other rule in the model matches.
    The prediction is null if no rule applies.
    """
    bitmask_exprs = (
        f"aggregate(conditions, 0L, (bits, test) -> bits | {_required_bits_sql(features, 'test.', bit)}) AS {name}"
        for bit, name in enumerate(("zeros", "ones"))
    )
    rule_conditions = _to_conditions(
        rules.selectExpr("model_name", "party", "confidence", *bitmask_exprs)
    )
    placeholders = (
        rules.select("model_name")
        .distinct()
        .selectExpr("*", "0L AS mask", "0L AS value")
    )
    matched = _match_conditions(
        rule_conditions.unionByName(placeholders, allowMissingColumns=True), patterns
    )
    vote_totals = matched.groupBy("pattern", "model_name", "party").agg(
        F.expr("count_if(mask <> 0) AS n_votes"),
        F.expr("sum(confidence) FILTER (WHERE mask <> 0) AS by_match"),
        F.expr("sum(confidence) FILTER (WHERE mask = 0) AS by_default"),
    )
    total_sql = "IF(sum(n_votes) OVER (PARTITION BY pattern, model_name) > 0, by_match, by_default) AS total"
    return _select_majority_class(
        vote_totals.selectExpr("*", total_sql), ["pattern", "model_name"]
    )


def count_correct_by_prefix(
    nodes: DataFrame, counts: DataFrame, features: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """For each model and ``trial_no``, count the rows classified correctly (``n_correct``) by the trials up to it.

    Each pattern is matched against the trees once. Running totals give its prediction after each matching
    trial, and a cumulative sum of the deltas between trials gives the count for each ensemble prefix.
    """
    prediction_nodes = get_prediction_nodes(nodes, features)
    parties = Lookup.of(
        prediction_nodes.groupBy("model_name").agg(
            F.expr("collect_set(party) AS parties")
        )
    )
    matched = _match_conditions(
        parties.join_to(prediction_nodes, ["model_name"]), counts
    )
    case_keys = ["model_name", "pattern", "negatives", "positives"]
    votes = matched.selectExpr(
        *case_keys,
        "trial_no",
        "trial_weight",
        "party AS choice",
        "explode(parties) AS party",
    )
    partition_sql = f"PARTITION BY {', '.join(case_keys)}"
    running_total_sql = f"sum(IF(party = choice, trial_weight, NULL)) OVER ({partition_sql}, party ORDER BY trial_no)"
    totals = votes.repartition(*case_keys).selectExpr(
        *case_keys, "trial_no", "party", f"{running_total_sql} AS total", "1 AS n_votes"
    )

    n_correct_sql = f"CASE predicted WHEN '{classes[0]}' THEN negatives WHEN '{classes[1]}' THEN positives ELSE 0 END"
    delta_sql = f"{n_correct_sql} - lag({n_correct_sql}, 1, 0) OVER ({partition_sql} ORDER BY trial_no) AS change"
    deltas = _select_majority_class(totals, [*case_keys, "trial_no"]).selectExpr(
        "model_name", "trial_no", delta_sql
    )
    by_trial = deltas.union(nodes.selectExpr("model_name", "trial_no", "0L")).groupBy(
        "model_name", "trial_no"
    )
    cumulative_sql = (
        "sum(change) OVER (PARTITION BY model_name ORDER BY trial_no) AS n_correct"
    )
    return by_trial.agg(F.expr("sum(change) AS change")).selectExpr(
        "model_name", "trial_no", cumulative_sql
    )
