"""Hand-computed expected results for jobs otherwise tested only against reference SQL. All test data is synthetic."""

import math

import pytest

from tallyrank.plans import evaluation, link_feed, stored_models
from tests.comparison import assert_same_rows
from tests.handmade import day, write_tables

D, R = "democrat", "republican"


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    """Write three vote records, two decision stumps on their first two votes, and a rule set on the same votes."""
    votes_by_id = {1: "yy", 2: "yn", 3: "??"}
    nodes = [
        (1, "m", 1, 1.0, None, None, None, None),
        (2, "m", 1, 1.0, 1, "hi_yes", 1, R),
        (3, "m", 1, 1.0, 1, "hi_yes", 0, D),
        (4, "m", 2, 2.0, None, None, None, None),
        (5, "m", 2, 2.0, 4, "wpcs_no", 1, D),
        (6, "m", 2, 2.0, 4, "wpcs_yes", 1, R),
    ]
    rules = [
        (1, "m", [("hi_yes", 1)], R, 0.6),
        (2, "m", [("hi_yes", 1), ("wpcs_no", 1)], D, 0.4),
        (3, "m", [("wpcs_no", 1)], D, 0.3),
        (4, "m", [], D, 0.5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("models"),
        new_votes=[
            (sheet_id, None, *votes, *"n" * 14)
            for sheet_id, votes in votes_by_id.items()
        ],
        vote_records=[
            (row_id, None, R if row_id == 1 else D, *votes, *"n" * 14)
            for row_id, votes in votes_by_id.items()
        ],
        tree_nodes=nodes,
        model_rules=rules,
    )


def test_stored_trees(spark, models_dir):
    predictions = stored_models.stored_tree_predictions(spark, models_dir)
    rows = predictions.select(
        "sheet_id", "predicted", "winning_weight", "n_leaves"
    ).collect()
    assert_same_rows(rows, [(1, R, 3.0, 2), (2, D, 2.0, 2), (3, D, 1.0, 1)])


def test_stored_rules(spark, models_dir):
    predictions = stored_models.stored_rule_predictions(spark, models_dir)
    rows = predictions.select(
        "sheet_id", "predicted", "winning_weight", "n_matched"
    ).collect()
    assert_same_rows(rows, [(1, R, 0.6, 1), (2, D, 0.7, 3), (3, D, 0.5, 0)])


def test_second_tree_improves_ensemble_accuracy(spark, models_dir):
    scores = stored_models.ensemble_prefix_scores(spark, models_dir).select(
        "trial_no", "n_rows", "n_correct"
    )
    assert sorted(scores.collect()) == [(1, 3, 2), (2, 3, 3)]


def test_paired_comparison_uses_latest_predictions_for_shared_cases(spark, tmp_path):
    runs = [("knn", "DDDRRD", 1), ("tree", "RRRRR", 0), ("tree", "DRRDR", 2)]
    predictions = [
        (1, learner, 1, 1, case_id, D, D if label == "D" else R, day(day_offset))
        for learner, labels, day_offset in runs
        for case_id, label in enumerate(labels)
    ]
    log_rows = [
        (score_id, *prediction) for score_id, prediction in enumerate(predictions)
    ]
    comparison = evaluation.paired_model_comparison(
        spark, write_tables(tmp_path, prediction_log=log_rows)
    )
    assert_same_rows(comparison.collect(), [(1, "knn", 1, "tree", 1, 1, 2, 1, 1, 0.2)])


def test_in_degree_power_law_fit_on_three_papers(spark, tmp_path):
    links = [(link_id, "x", cited, None) for link_id, cited in enumerate("abcc")]
    fits = link_feed.in_degree_power_law(
        spark, write_tables(tmp_path, citation_links=links)
    )
    xmin_1_fit = (1, 3, 1 + 3 / math.log(16), math.exp(-0.75 * math.log2(3)))
    assert_same_rows(
        fits.collect(),
        [
            (*xmin_1_fit[:3], 1 / 3 - xmin_1_fit[3]),
            (2, 1, 1 + 1 / math.log(4 / 3), 0.0),
        ],
    )
