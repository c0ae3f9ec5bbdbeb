"""Jobs that fit decision trees, boosted ensembles and rule sets to the voting records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.rates import rates
from tallyrank.functions.votes import (
    FEATURES,
    PARTIES,
    condition_text,
    feature_name,
    party_name,
    path_text,
)
from tallyrank.operators import (
    boosting,
    forests,
    metrics,
    resampling,
    splits,
    winnowing,
)
from tallyrank.operators.encoding import pattern_counts
from tallyrank.operators.joins import Lookup
from tallyrank.operators.pattern_index import PatternIndex
from tallyrank.operators.resampling import get_test_counts
from tallyrank.operators.rules import confidence_sql, simplify_rules
from tallyrank.operators.trees import fit_trees, assign_leaves
from tallyrank.plans.inputs import (
    read_chamber_rows,
    read_holdout_rows,
    read_labelled_rows,
)
from tallyrank.plans.saved_models import Sheets
from tallyrank.scratch import (
    checkpoint,
    materialize_with_metrics,
    new_scratch_path,
    write_table,
)
from tallyrank.sources.models import load_model, save_model
from tallyrank.sources.tables import NEW_VOTES


def _party_count_columns() -> list[Column]:
    return [
        F.expr("bigint(negatives) AS n_democrat"),
        F.expr("bigint(positives) AS n_republican"),
    ]


def _format_nodes(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    display_cols = path_text().alias("node_path"), feature_name("split").alias(
        "split_feature"
    )
    return nodes.select(
        *by,
        *display_cols,
        *_party_count_columns(),
        party_name("label").alias("predicted"),
    )


def _predict_rows(
    nodes: DataFrame, split_counts: DataFrame, rows: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each test pattern in ``split_counts`` to a leaf and join the predictions back to ``rows``."""
    leaves = assign_leaves(
        nodes.withColumn("path", path_text()), get_test_counts(split_counts, by), by
    )
    scored = Lookup.of(
        leaves.select(*by, "pattern", "predicted", "path")
    ).join_to_stored(rows, [*by, "pattern"])
    party_cols = party_name("label").alias("actual"), party_name("predicted").alias(
        "predicted"
    )
    return scored.select("row_id", *by, *party_cols, F.col("path").alias("node_path"))


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information gain and gain ratio, and flag the feature chosen for the root split."""
    scores = splits.split_scores(
        pattern_counts(read_labelled_rows(spark, data_dir)), len(FEATURES)
    )
    feature_col = feature_name("feature").alias("feature")
    return scores.select(
        feature_col, F.col("n_on").alias("n_ones"), "gain", "gain_ratio", "is_chosen"
    )


def fit_pruned_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pruned decision tree on all records and return one row per node."""
    return _format_nodes(fit_trees(pattern_counts(read_labelled_rows(spark, data_dir))))


def tree_holdout_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a tree on the training set, save it as ``model``, and score the holdout set with the saved tree."""
    model_path = f"{out_dir or new_scratch_path(spark, 'holdout-tree')}/model"
    rows = read_holdout_rows(spark, data_dir)
    counts = checkpoint(resampling.split_counts(rows, "NOT is_test", "is_test"))
    save_model(fit_trees(counts), model_path)
    return _predict_rows(load_model(spark, model_path), counts, rows.where("is_test"))


def cross_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified 10-fold cross-validation and return each record's out-of-fold prediction."""
    folds = checkpoint(resampling.stratified_folds(read_labelled_rows(spark, data_dir)))
    counts = checkpoint(resampling.fold_counts(folds))
    return _predict_rows(fit_trees(counts, ["fold"]), counts, folds, ["fold"])


def trees_by_chamber(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one tree per chamber, write the trees to ``nodes``, and return summary statistics for each."""
    nodes = fit_trees(
        pattern_counts(read_chamber_rows(spark, data_dir), ["chamber"]), ["chamber"]
    )
    saved_nodes = write_table(
        _format_nodes(nodes, ["chamber"]),
        f"{out_dir or new_scratch_path(spark, 'chamber-trees')}/nodes",
    )
    return saved_nodes.groupBy("chamber").agg(
        F.expr("max(n_democrat + n_republican) AS n_rows"),
        F.expr("count_if(split_feature IS NULL) AS n_leaves"),
        F.expr("max(regexp_count(node_path, '=')) AS tree_depth"),
        F.expr("max(split_feature) FILTER (WHERE node_path = '') AS root_feature"),
        F.expr(
            "sum(least(n_democrat, n_republican)) FILTER (WHERE split_feature IS NULL) AS n_errors"
        ),
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to ten boosted trees and return their leaves with record counts and tree weights."""
    counts = checkpoint(pattern_counts(read_labelled_rows(spark, data_dir)))
    leaves = boosting.fit_ensembles(counts).drop("negatives", "positives")
    leaf_keys = ["trial_no", "mask", "value"]
    matches_by_leaf = (
        PatternIndex.build(counts)
        .matches(leaves.select(*leaf_keys))
        .groupBy(*leaf_keys)
    )
    leaf_counts = matches_by_leaf.agg(
        F.expr("sum(negatives) AS negatives"), F.expr("sum(positives) AS positives")
    )
    display_cols = path_text().alias("node_path"), party_name("label").alias(
        "predicted"
    )
    return leaves.join(leaf_counts, leaf_keys).select(
        "trial_no",
        *display_cols,
        *_party_count_columns(),
        "weighted_error",
        "trial_weight",
    )


def boosted_new_vote_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit boosted trees on all records, save them as ``model``, and write ``predictions`` for the unlabelled sheets."""
    out_dir = out_dir or new_scratch_path(spark, "sheet-scoring")
    save_model(
        boosting.fit_ensembles(pattern_counts(read_labelled_rows(spark, data_dir))),
        f"{out_dir}/model",
    )
    scored = Sheets.of(NEW_VOTES.read(spark, data_dir)).score(
        load_model(spark, f"{out_dir}/model")
    )
    return write_table(scored, f"{out_dir}/predictions")


def fit_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pruned tree and convert its leaves to simplified if-then rules with coverage and confidence."""
    counts = pattern_counts(read_labelled_rows(spark, data_dir)).withColumn(
        "fit_no", F.lit(1)
    )
    by = ["fit_no"]
    counts, stats = materialize_with_metrics(
        counts, majority="int(coalesce(sum(positives - negatives), 0) > 0)"
    )
    rules = simplify_rules(fit_trees(counts, by).where("split IS NULL"), counts, by)
    return rules.select(
        condition_text().alias("conditions"),
        party_name("label").alias("party"),
        F.expr("bigint(negatives + positives) AS n_covered"),
        F.expr("bigint(IF(label = 1, positives, negatives)) AS n_correct"),
        F.expr(f"{confidence_sql()} AS confidence"),
        F.lit(PARTIES[stats["majority"]]).alias("default_party"),
    )


def fit_boosted_rule_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit up to ten boosted rule sets, save them as ``model``, and return each trial's rules.

    Coverage and confidence use the trial's sample weights. Each trial has one default rule, with no
    conditions or confidence, which applies when no other rule matches. ``rule_error`` is the
    weighted error of the trial's rules. ``tree_error`` is the weighted error of their source tree,
    which determines the trial's weight and the next trial's sample weights.
    """
    model_path = f"{out_dir or new_scratch_path(spark, 'boosted-rules')}/model"
    ensemble = boosting.boost(pattern_counts(read_labelled_rows(spark, data_dir)))
    save_model(ensemble.rule_sets(), model_path)
    rules = load_model(spark, model_path)
    evaluated_rules = Lookup.of(ensemble.rule_errors(rules)).join_to_stored(
        rules, ["trial_no"]
    )
    return evaluated_rules.select(
        "trial_no",
        condition_text().alias("conditions"),
        party_name("label").alias("party"),
        F.expr("confidence IS NULL AS is_default"),
        F.expr("negatives + positives AS covered_weight"),
        F.expr("IF(label = 1, positives, negatives) AS correct_weight"),
        "confidence",
        "rule_error",
        F.col("weighted_error").alias("tree_error"),
        "trial_weight",
    )


def winnow_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which features improve a tree on held-out records. Writes the train/validation split to ``halves``."""
    write_halves = partial(
        write_table, path=f"{out_dir or new_scratch_path(spark, 'winnowing')}/halves"
    )
    rows = resampling.random_halves(read_labelled_rows(spark, data_dir))
    rows, row_counts = materialize_with_metrics(
        rows, write_halves, n_rows="count(*)", n_check="count_if(is_check)"
    )
    split_counts = checkpoint(resampling.split_counts(rows, "NOT is_check", "is_check"))
    return winnowing.winnow_features(split_counts, len(FEATURES)).select(
        feature_name("feature").alias("feature"),
        *(F.expr(f"{row_counts[name]}L AS {name}") for name in ("n_rows", "n_check")),
        "is_used",
        "errors_with",
        "errors_without",
        "kept",
    )


def random_forest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_trees: int = forests.TREES,
    seed: int = 350,
) -> DataFrame:
    """Fit a random forest, then score the training set out-of-bag and the holdout set with all trees.

    Writes the forest to ``model``, the ``predictions``, and the counts, accuracy and kappa of both sets to ``scores``.
    """
    out_dir = out_dir or new_scratch_path(spark, "random-forest")
    rows = read_holdout_rows(spark, data_dir)
    bootstrap_samples = resampling.bootstrap_splits(
        rows.where("NOT is_test").drop("is_test"), n_trees, seed
    )
    save_model(forests.fit_forest(bootstrap_samples, n_trees, seed), f"{out_dir}/model")

    forest_votes = forests.ForestVotes.of(
        load_model(spark, f"{out_dir}/model"), rows.select("pattern").distinct()
    )
    holdout_votes = forest_votes.of_all_trees(rows.where("is_test"))
    all_votes = holdout_votes.unionByName(
        forest_votes.out_of_bag(bootstrap_samples).withColumn("is_test", F.lit(False))
    )
    party_cols = party_name("label").alias("actual"), party_name("predicted").alias(
        "predicted"
    )
    predictions = all_votes.select(
        "row_id",
        "is_test",
        *party_cols,
        "n_voters",
        F.col("n_positive").alias("n_republican"),
    )
    predictions = write_table(predictions, f"{out_dir}/predictions")

    scored = predictions.where("n_voters > 0").selectExpr(
        "*", "IF(is_test, 'holdout', 'out_of_bag') AS evaluation"
    )
    outcomes = metrics.binary_outcomes(scored, PARTIES[1], ["evaluation"])
    outcomes.select("*", *rates("accuracy", "kappa")).write.parquet(f"{out_dir}/scores")
    return predictions
