"""k-nearest neighbor (k-NN) jobs that find similar voting records and predict a member's party.

Records with the same votes have the same neighbors, so every job searches once per distinct
pattern and joins the results back to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.rates import rates
from tallyrank.functions.votes import PARTIES, party_name
from tallyrank.operators import resampling
from tallyrank.operators.encoding import pattern_counts, sheet_patterns
from tallyrank.operators.joins import Lookup
from tallyrank.operators.metrics import mark_best, outcome_cells, pattern_outcomes
from tallyrank.operators.neighbors import NeighborSearch, find_nearest_rows
from tallyrank.operators.resampling import get_test_counts, get_train_counts
from tallyrank.operators.tuning import (
    NeighborSetting,
    Resamples,
    Scheme,
    search_neighbors,
)
from tallyrank.plans.inputs import (
    read_chamber_rows,
    read_holdout_rows,
    read_labelled_rows,
)
from tallyrank.scratch import checkpoint, materialize_with_metrics
from tallyrank.sources.grids import grid
from tallyrank.sources.tables import NEW_VOTES

# Default values of k for the grid search.
DEFAULT_KS = (5, 7, 9)

# The accuracy estimate's error exceeds _ESTIMATE_MARGIN with probability at most _ESTIMATE_ALPHA.
_ESTIMATE_MARGIN = 0.02
_ESTIMATE_ALPHA = 1e-6
_ESTIMATE_SEED = 12


def _party_vote_columns() -> list[Column]:
    """Return columns for the predicted party and each party's neighbor vote count."""
    counts = F.expr("negative_votes AS n_democrat"), F.expr(
        "positive_votes AS n_republican"
    )
    return [party_name("predicted").alias("predicted"), *counts]


def classify_sheets(search: NeighborSearch, sheets: DataFrame) -> DataFrame:
    """Predict the party for each (``sheet_id``, ``pattern``) row using 10-NN."""
    predictions = search.classify(sheets.select("pattern").distinct()).select(
        "pattern", *_party_vote_columns()
    )
    return Lookup.of(predictions).join_to_stored(sheets, ["pattern"]).drop("pattern")


def _classify_held_out(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Classify each test pattern in the materialized split counts using 10-NN."""
    return NeighborSearch.over(get_train_counts(counts, by), by).classify(
        get_test_counts(counts, by)
    )


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holdout record's 10 nearest training records, including ties, with one row per neighbor pattern."""
    rows = read_holdout_rows(spark, data_dir)
    test_rows = rows.where("is_test")
    train_counts = pattern_counts(rows.where("NOT is_test"), neighbor_id="min(row_id)")
    pairs = NeighborSearch.over(train_counts).neighbors(
        test_rows.select("pattern").distinct()
    )
    pairs = pairs.selectExpr(
        "pattern", "neighbor_id", "negatives + positives AS n_neighbors", "dist2"
    )
    return (
        Lookup.of(pairs)
        .join_to_stored(test_rows.select("row_id", "pattern"), ["pattern"])
        .drop("pattern")
    )


def approx_knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbors per holdout record, with 90% recall and lower cost than exact search."""
    rows = read_holdout_rows(spark, data_dir)
    pairs = find_nearest_rows(
        rows.where("NOT is_test"), rows.where("is_test"), min_hits=0.9
    )
    return pairs.select("row_id", "neighbor_id", "dist2")


def knn_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-NN party prediction and neighbor vote counts for each holdout record."""
    rows = read_holdout_rows(spark, data_dir)
    predictions = _classify_held_out(
        checkpoint(resampling.split_counts(rows, "NOT is_test", "is_test"))
    )
    scored = Lookup.of(predictions).join_to_stored(rows.where("is_test"), ["pattern"])
    return scored.select(
        "row_id", party_name("label").alias("actual"), *_party_vote_columns(), "radius"
    )


def knn_sheet_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every valid vote sheet by its 10 nearest labelled records."""
    search = NeighborSearch.over(pattern_counts(read_labelled_rows(spark, data_dir)))
    return classify_sheets(
        search, checkpoint(sheet_patterns(NEW_VOTES.read(spark, data_dir)))
    )


def cross_validate_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's out-of-fold 10-NN prediction from stratified 10-fold cross-validation."""
    folds = checkpoint(resampling.stratified_folds(read_labelled_rows(spark, data_dir)))
    predictions = _classify_held_out(
        checkpoint(resampling.fold_counts(folds)), ["fold"]
    )
    scored = Lookup.of(predictions).join_to_stored(folds, ["fold", "pattern"])
    return scored.select(
        "row_id", "fold", party_name("label").alias("actual"), *_party_vote_columns()
    )


def knn_holdout_by_chamber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 10-NN on a separate holdout split for each chamber."""
    by = ["chamber"]
    rows = resampling.holdout_split(read_chamber_rows(spark, data_dir), by=by)
    counts = checkpoint(resampling.split_counts(rows, "NOT is_test", "is_test", by))
    train_sizes = (
        counts.groupBy(*by)
        .agg(F.expr("sum(negatives + positives) AS n_train"))
        .where("n_train > 0")
    )
    outcomes = train_sizes.join(
        pattern_outcomes(_classify_held_out(counts, by), by), by
    )
    totals = F.expr("tp + fp + fn + tn AS n_test"), F.expr("tp + tn AS n_correct")
    return outcomes.select(*by, "n_train", *totals, *rates("accuracy", "kappa"))


def _leave_one_out_outcomes(
    train_counts: DataFrame, test_counts: DataFrame, ks: Sequence[int]
) -> DataFrame:
    predictions = NeighborSearch.over(train_counts).leave_one_out(test_counts, ks)
    return pattern_outcomes(predictions, ["k"], grid(train_counts.sparkSession, k=ks))


def knn_leave_one_out_sweep(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = range(1, 21)
) -> DataFrame:
    """Evaluate each ``k`` with leave-one-out cross-validation, which needs no random split."""
    counts = checkpoint(pattern_counts(read_labelled_rows(spark, data_dir)))
    return _leave_one_out_outcomes(counts, counts, ks).select(
        "*", *rates("accuracy", "kappa")
    )


def approx_knn_accuracy(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Estimate leave-one-out accuracy per ``k`` to within 2 percentage points, as a quick check before tuning.

    All records are used for training, but only a seeded sample is scored. Hoeffding's inequality sets the
    sample size at about 20,000 records regardless of table size; smaller tables are scored in full.
    """
    rows = read_labelled_rows(spark, data_dir)
    counts, metrics = materialize_with_metrics(
        pattern_counts(rows), n_rows="coalesce(sum(negatives + positives), 0)"
    )
    sample_size = math.ceil(
        math.log(2 * len(ks) / _ESTIMATE_ALPHA) / (2 * _ESTIMATE_MARGIN**2)
    )
    sample = rows.where(
        f"pmod(xxhash64({_ESTIMATE_SEED}, row_id), {max(metrics['n_rows'], 1)}) < {sample_size}"
    )
    scores = _leave_one_out_outcomes(
        counts, checkpoint(pattern_counts(sample)), ks
    ).select("k", *rates("accuracy"))
    return scores.selectExpr(
        "k", f"{metrics['n_rows']}L AS n_rows", "accuracy AS approx_accuracy"
    )


def knn_refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``k`` on the holdout set, refit on all records, and return the training confusion matrix."""
    candidates = dict.fromkeys(
        (Scheme.HOLDOUT, Scheme.ALL_ROWS), [NeighborSetting(k) for k in DEFAULT_KS]
    )
    search = search_neighbors(
        Resamples.draw(read_holdout_rows(spark, data_dir), candidates), candidates
    )
    scores = search.scores_of(Scheme.HOLDOUT).selectExpr("k", "tp + tn AS n_correct")
    _, outcomes = search.refit_best(mark_best(scores, "n_correct", ["k"]))
    return outcome_cells(outcomes, PARTIES, ["k"]).withColumnRenamed("n", "n_rows")
