"""Jobs that run inference with the trees and rule sets stored in the model tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrank.functions.votes import FEATURES, PARTIES
from tallyrank.operators.encoding import pattern_counts, sheet_patterns
from tallyrank.operators.joins import Lookup
from tallyrank.operators.stored_models import (
    count_correct_by_prefix,
    rule_predictions,
    tree_predictions,
)
from tallyrank.plans.inputs import read_labelled_rows
from tallyrank.scratch import checkpoint, materialize_with_metrics
from tallyrank.sources.tables import MODEL_RULES, NEW_VOTES, TREE_NODES

_Predictor = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def _classify_sheets(
    sheets: DataFrame, models: DataFrame, predict: _Predictor
) -> DataFrame:
    valid_sheets = checkpoint(sheet_patterns(sheets))
    predictions = predict(models, valid_sheets.select("pattern").distinct(), FEATURES)
    return (
        Lookup.of(predictions).join_to_stored(valid_sheets, ["pattern"]).drop("pattern")
    )


def stored_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every valid vote sheet with every stored tree and ensemble."""
    scored = _classify_sheets(
        NEW_VOTES.read(spark, data_dir),
        TREE_NODES.read(spark, data_dir),
        tree_predictions,
    )
    return scored.withColumnRenamed("n_votes", "n_leaves")


def stored_rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every valid vote sheet with every stored rule set."""
    scored = _classify_sheets(
        NEW_VOTES.read(spark, data_dir),
        MODEL_RULES.read(spark, data_dir),
        rule_predictions,
    )
    return scored.withColumnRenamed("n_votes", "n_matched")


def ensemble_prefix_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored ensemble's accuracy on the labelled records after each tree is added."""
    counts, metrics = materialize_with_metrics(
        pattern_counts(read_labelled_rows(spark, data_dir)),
        n="coalesce(sum(negatives + positives), 0)",
    )
    correct_counts = count_correct_by_prefix(
        TREE_NODES.read(spark, data_dir), counts, FEATURES, PARTIES
    )
    scores = correct_counts.selectExpr(
        "model_name", "trial_no", f"{metrics['n']}L AS n_rows", "n_correct"
    )
    return scores.selectExpr("*", "try_divide(n_correct, n_rows) AS accuracy")
