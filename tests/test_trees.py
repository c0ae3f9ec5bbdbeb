"""Compare trees, rules, winnowing and boosting with brute-force references under both distribution strategies."""

import math
from collections import defaultdict

import pytest

from tallyrank.functions.subtrees import TreeOptions
from tallyrank.functions.votes import FEATURES, PARTIES, path_text
from tallyrank.operators import resampling
from tallyrank.operators.encoding import pattern_counts
from tallyrank.operators.splits import split_scores
from tallyrank.operators.trees import fit_trees
from tallyrank.plans import inputs, trees
from tallyrank.settings import TASK_PATTERNS
from tests import brute_force as slow
from tests.comparison import assert_same_rows
from tests.handmade import write_tables

COUNTS_SCHEMA = "pattern bigint, negatives bigint, positives bigint"


@pytest.fixture(scope="module")
def members(odd_dir):
    return slow.load_valid_members(odd_dir)


@pytest.fixture(scope="module")
def trials(spark, odd_dir):
    """Return the leaves of each boosted tree, keyed by trial number."""
    leaves_by_trial = defaultdict(list)
    for leaf in trees.fit_boosted_trees(spark, odd_dir).orderBy("trial_no").collect():
        leaves_by_trial[leaf.trial_no].append(leaf)
    return leaves_by_trial


def _find_leaf(leaves, member):
    (leaf,) = (
        leaf for leaf in leaves if member.passes(slow.parse_conditions(leaf.node_path))
    )
    return leaf


def _republican_share(trials, member):
    matched_leaves = [_find_leaf(leaves, member) for leaves in trials.values()]
    republican_weight = sum(
        leaf.trial_weight for leaf in matched_leaves if leaf.predicted == "republican"
    )
    return republican_weight / sum(leaf.trial_weight for leaf in matched_leaves)


def _score_member(tree, member):
    return (
        member.party,
        tree.predict(member),
        slow.format_conditions(tree.leaf_of(member).tests),
    )


def test_split_scores(spark, odd_dir, members):
    scores, chosen = slow.score_splits(members)
    assert_same_rows(
        trees.split_scores(spark, odd_dir).collect(),
        [(f, *scores[f], f == chosen) for f in FEATURES],
    )


def test_split_scores_include_all_features_for_empty_input(spark, empty_dir):
    assert_same_rows(
        trees.split_scores(spark, empty_dir).collect(),
        [(f, 0, 0.0, None, False) for f in FEATURES],
    )


def test_pruned_tree(spark, odd_dir, members, either_size):
    assert_same_rows(
        trees.fit_pruned_tree(spark, odd_dir).collect(), slow.fit_tree(members).rows()
    )


def test_pruned_tree_on_generated_records(spark, sample_dir):
    expected = slow.fit_tree(slow.load_valid_members(sample_dir)).rows()
    assert_same_rows(trees.fit_pruned_tree(spark, sample_dir).collect(), expected)


def test_unpruned_tree_with_max_depth(spark, odd_dir, members, either_size):
    counts = pattern_counts(inputs.read_labelled_rows(spark, odd_dir))
    nodes = fit_trees(counts, options=TreeOptions(confidence=None, max_depth=1)).select(
        path_text()
    )
    assert_same_rows(
        nodes.collect(),
        [row[:1] for row in slow.fit_tree(members, prune=False, max_depth=1).rows()],
    )


def test_large_nodes_without_a_useful_split_are_leaves(spark, as_if_huge):
    pure = [("pure", pattern, 2, 0) for pattern in range(128)]
    parity = [
        ("parity", pattern, pattern.bit_count() % 2, 1 - pattern.bit_count() % 2)
        for pattern in range(128)
    ]
    nodes = fit_trees(
        spark.createDataFrame(pure + parity, f"name string, {COUNTS_SCHEMA}"), ["name"]
    )
    expected = [
        ("pure", 0, 0, [], None, 256.0, 0.0, 0),
        ("parity", 0, 0, [], None, 64.0, 64.0, 0),
    ]
    assert_same_rows(nodes.collect(), expected)


def test_complementary_features_tie_with_highly_skewed_counts(spark):
    counts = spark.createDataFrame(
        [(0b01, 987_654_321, 0), (0b10, 0, 3)], COUNTS_SCHEMA
    )
    scores = split_scores(counts, 2).select("feature", "gain_ratio", "is_chosen")
    assert_same_rows(scores.collect(), [(0, 1.0, True), (1, 1.0, False)])
    assert fit_trees(counts).where("mask = 0").first().split == 0


def test_stored_tree_holdout_predictions(spark, odd_dir, members):
    train_set, test_set = slow.holdout_split(members)
    tree = slow.fit_tree(train_set)
    expected = [(member.row_id, *_score_member(tree, member)) for member in test_set]
    assert_same_rows(trees.tree_holdout_predictions(spark, odd_dir).collect(), expected)


def test_empty_training_set_yields_single_democrat_leaf(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, vote_records=[(5, "upper", "republican", *"y" * 16)]
    )
    assert_same_rows(
        trees.tree_holdout_predictions(spark, data_dir).collect(),
        [(5, "republican", "democrat", "")],
    )
    unused_features = [(feature, 1, 1, False, 1, 1, False) for feature in FEATURES]
    assert_same_rows(trees.winnow_features(spark, data_dir).collect(), unused_features)


def test_trees_for_large_and_small_chambers(
    spark, odd_dir, members, either_size, tmp_path
):
    summaries, nodes = [], []
    for chamber in {member.chamber for member in members} - {None}:
        tree = slow.fit_tree(
            [member for member in members if member.chamber == chamber]
        )
        depth = max(len(leaf.tests) for leaf in tree.leaves())
        errors = sum(tree.predict(member) != member.party for member in tree.members)
        summaries.append(
            (chamber, len(tree.members), len(tree.leaves()), depth, tree.split, errors)
        )
        nodes += [(chamber, *row) for row in tree.rows()]
    assert_same_rows(
        trees.trees_by_chamber(spark, odd_dir, str(tmp_path)).collect(), summaries
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "nodes")).collect(), nodes)


def test_rule_set(spark, odd_dir, members):
    expected = [
        (
            slow.format_conditions(conditions),
            party,
            *slow.rule_statistics(conditions, party, members),
            slow.majority_party(members),
        )
        for conditions, party in slow.fit_rules(members)
    ]
    assert_same_rows(trees.fit_rule_set(spark, odd_dir).collect(), expected)


def test_winnowing(spark, odd_dir, members, tmp_path):
    result = trees.winnow_features(spark, odd_dir, str(tmp_path)).collect()
    is_validation = {
        row.row_id: row.is_check
        for row in spark.read.parquet(str(tmp_path / "halves")).collect()
    }
    validation_set = [member for member in members if is_validation[member.row_id]]
    tree = slow.fit_tree(
        [member for member in members if not is_validation[member.row_id]]
    )
    assert len(tree.members) == len(members) // 2

    errors = {
        excluded: sum(tree.predict(m, excluded) != m.party for m in validation_set)
        for excluded in (None, *FEATURES)
    }
    used = {node.split for node in tree.walk()}
    expected = [
        (
            f,
            len(members),
            len(validation_set),
            f in used,
            errors[None],
            errors[f],
            f in used and errors[f] >= errors[None],
        )
        for f in FEATURES
    ]
    assert_same_rows(result, expected)


def test_boosting_starts_from_the_pruned_tree(trials, members):
    first_trial = [
        (leaf.node_path, None, leaf.n_democrat, leaf.n_republican, leaf.predicted)
        for leaf in trials[1]
    ]
    assert_same_rows(
        first_trial, [row for row in slow.fit_tree(members).rows() if row[1] is None]
    )


def test_boosting_reweights_the_misclassified_rows(trials, members):
    assert list(trials) == list(range(1, 11))
    weights = dict.fromkeys(members, 1.0)
    for leaves in trials.values():
        misclassified = {
            member
            for member in members
            if _find_leaf(leaves, member).predicted != member.party
        }
        error = sum(weights[member] for member in misclassified) / len(members)
        for leaf in leaves:
            leaf_members = [
                member
                for member in members
                if member.passes(slow.parse_conditions(leaf.node_path))
            ]
            assert (leaf.n_democrat, leaf.n_republican) == slow.count_by_party(
                leaf_members
            )
            assert (leaf.weighted_error, leaf.trial_weight) == pytest.approx(
                (error, math.log((1 - error) / error))
            )
        weights = {
            m: weight / 2 / (error if m in misclassified else 1 - error)
            for m, weight in weights.items()
        }
    n_correct = sum(
        (_republican_share(trials, member) > 0.5) == (member.party == "republican")
        for member in members
    )
    assert n_correct / len(members) >= 1 - trials[1][0].weighted_error


def test_sheets_are_scored_by_the_stored_ensemble(spark, odd_dir, trials):
    shares = {
        sheet.row_id: _republican_share(trials, sheet)
        for sheet in slow.load_valid_sheets(odd_dir)
    }
    expected = [
        (sheet_id, True, "republican" if share > 0.5 else "democrat", share)
        for sheet_id, share in shares.items()
    ]
    invalid = [(1, False, None, None), (2, False, None, None)]
    assert_same_rows(
        trees.boosted_new_vote_scoring(spark, odd_dir).collect(), expected + invalid
    )


def test_forest_uses_out_of_bag_trees_for_training_rows_and_all_trees_for_holdout(
    spark, odd_dir, members, tmp_path
):
    result = trees.random_forest_job(
        spark, odd_dir, str(tmp_path), n_trees=70, seed=1
    ).collect()
    train_df = (
        inputs.read_holdout_rows(spark, odd_dir).where("NOT is_test").drop("is_test")
    )
    samples = resampling.bootstrap_splits(train_df, 70, 1).collect()
    in_bag = {(row.resample_no, row.row_id) for row in samples if row.n_draws}
    leaves = (
        spark.read.parquet(str(tmp_path / "model")).where("split IS NULL").collect()
    )
    expected = []
    test_set = slow.holdout_split(members)[1]
    for m in members:
        matched_leaves = (
            leaf for leaf in leaves if m.pattern & leaf.mask == leaf.value
        )
        votes = [
            leaf.label
            for leaf in matched_leaves
            if (leaf.tree_no, m.row_id) not in in_bag
        ]
        expected.append(
            (
                m.row_id,
                m in test_set,
                m.party,
                PARTIES[2 * sum(votes) > len(votes)],
                len(votes),
                sum(votes),
            )
        )
    assert_same_rows(result, expected)
    assert {row.n_voters for row in result if row.is_test} == {70}
    assert len({leaf.path[0] for leaf in leaves}) > 12

    tree_accuracy = slow.accuracy_and_kappa(
        *slow.outcomes(test_set, slow.fit_tree(slow.holdout_split(members)[0]).predict)
    )[0]
    scores = dict(
        spark.read.parquet(str(tmp_path / "scores"))
        .select("evaluation", "accuracy")
        .collect()
    )
    assert scores["holdout"] >= tree_accuracy and scores["out_of_bag"] > 0.7


def test_row_sampled_by_every_tree_has_no_out_of_bag_prediction(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        vote_records=[(row_id, None, "republican", *"y" * 16) for row_id in (1, 2)],
    )
    expected = [
        (1, False, "republican", None, 0, 0),
        (2, True, "republican", "republican", 500, 500),
    ]
    assert_same_rows(trees.random_forest_job(spark, data_dir).collect(), expected)
