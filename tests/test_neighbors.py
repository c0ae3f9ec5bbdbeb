"""Tests for the pattern indexes and for nearest-neighbor jobs with no SQL equivalent."""

import random

import numpy as np
import pytest

from tallyrank.operators import resampling
from tallyrank.operators.hamming import HammingIndex
from tallyrank.operators.neighbors import (
    NeighborSearch,
    find_nearest_rows,
    resampled_balls,
    predict_by_vote,
)
from tallyrank.operators.pattern_index import PatternIndex
from tallyrank.plans import inputs, neighbors
from tallyrank.scratch import checkpoint
from tests import brute_force as slow
from tests.comparison import assert_same_rows
from tests.handmade import write_tables


def _pattern(votes):
    return sum(
        {"y": 1, "n": 2, "?": 0}[vote] << 2 * position
        for position, vote in enumerate(votes)
    )


def test_pattern_index_matches_brute_force(spark, either_size):
    rng = random.Random(0)

    def random_bits():
        return rng.getrandbits(7) | rng.getrandbits(3) << 60

    rows = sorted({(rng.choice("aab"), random_bits()) for _ in range(400)})
    probes = [
        (
            rng.choice("abc"),
            random_bits() | random_bits(),
            random_bits(),
            rng.randrange(3),
        )
        for _ in range(40)
    ] + [("a", 0, 0, 0)]
    index = PatternIndex.build(
        spark.createDataFrame(rows, "name string, pattern bigint"), ["name"]
    )
    matches_df = index.near(
        spark.createDataFrame(
            probes, "name string, mask bigint, value bigint, radius int"
        )
    )
    expected = [
        (name, mask, value, radius, pattern)
        for name, mask, value, radius in probes
        for group, pattern in rows
        if group == name and ((pattern ^ value) & mask).bit_count() <= radius
    ]
    assert_same_rows(matches_df.collect(), expected)


def test_knn_includes_distance_ties_and_predicts_negative_on_tied_vote(spark):
    train_rows = [(_pattern(votes), 1, 0) for votes in ("yyn", "ynn", "?yn")]
    train_rows += [(_pattern(votes), 0, 1) for votes in ("nny", "nyy", "n?y")]
    search = NeighborSearch.over(
        spark.createDataFrame(
            train_rows, "pattern bigint, negatives bigint, positives bigint"
        )
    )
    queries_df = spark.createDataFrame(
        [(votes, _pattern(votes)) for votes in ("y?n", "???", "nn?")],
        ["votes", "pattern"],
    )
    predictions_df = search.classify(queries_df, [3]).select(
        "votes", "negative_votes", "positive_votes", "radius", "predicted"
    )
    assert_same_rows(
        predictions_df.collect(),
        [("y?n", 3, 0, 2, 0), ("???", 3, 3, 3, 0), ("nn?", 1, 3, 3, 1)],
    )


def test_search_radius_expands_from_zero_for_heavily_duplicated_patterns(spark):
    train_rows = [(0b0, 10**12, 5), (0b1, 1, 2), (0b1111_1111_1111, 0, 4)]
    search = NeighborSearch.over(
        spark.createDataFrame(
            train_rows, "pattern bigint, negatives bigint, positives bigint"
        )
    )
    predictions_df = search.classify(
        spark.createDataFrame([row[:1] for row in train_rows], "pattern bigint")
    )
    expected = [
        (0b0, 0, 10**12, 5),
        (0b1, 1, 10**12 + 1, 7),
        (0b1111_1111_1111, 12, 10**12 + 1, 11),
    ]
    assert_same_rows(
        predictions_df.select(
            "pattern", "radius", "negative_votes", "positive_votes"
        ).collect(),
        expected,
    )


def test_shared_search_without_margin_matches_per_resample_search(spark, odd_dir):
    group_cols = ["resample_no"]
    splits_df = resampling.bootstrap_splits(
        inputs.read_labelled_rows(spark, odd_dir), times=4
    )
    counts_df = checkpoint(
        resampling.split_counts(splits_df, "n_draws", "is_test", group_cols)
    )
    per_resample_search = NeighborSearch.over(
        resampling.get_train_counts(counts_df, group_cols), group_cols
    )
    expected_df = per_resample_search.classify(
        resampling.get_test_counts(counts_df, group_cols), [5]
    )
    actual_df = predict_by_vote(
        resampled_balls(counts_df, group_cols, 5, margin=1).selectExpr("*", "5 AS k")
    )
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_single_record_has_no_neighbors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, vote_records=[(5, "upper", "republican", *"y" * 16)]
    )
    predictions_df = neighbors.knn_holdout_predictions(spark, data_dir)
    assert_same_rows(
        predictions_df.collect(), [(5, "republican", "democrat", 0, 0, None)]
    )
    sweep_df = neighbors.knn_leave_one_out_sweep(spark, data_dir)
    assert_same_rows(
        sweep_df.collect(), [(k, 0, 0, 1, 0, 0.0, 0.0) for k in range(1, 21)]
    )


def test_approx_accuracy_is_exact_for_small_table(spark, odd_dir):
    members = slow.load_valid_members(odd_dir)

    def compute_accuracy(k):
        predictions = (
            slow.majority_party(
                slow.neighbors(m, [o for o in members if o is not m], k)
            )
            for m in members
        )
        return sum(
            party == member.party for party, member in zip(predictions, members)
        ) / len(members)

    expected = [(k, len(members), compute_accuracy(k)) for k in range(2, 9)]
    assert_same_rows(neighbors.approx_knn_accuracy(spark, odd_dir).collect(), expected)


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_hamming_join_matches_brute_force(spark, either_size, radius):
    rng = random.Random(radius)
    rows = sorted(
        {
            (rng.choice("aab"), rng.getrandbits(4) << 6 | rng.getrandbits(4) << 21)
            for _ in range(300)
        }
    )
    probes = sorted(
        {
            (rng.choice("abc"), pattern ^ rng.choice([0, 1, 1 << 62]))
            for _, pattern in rows[::5]
        }
    )
    index = HammingIndex.build(
        spark.createDataFrame(rows, "name string, pattern bigint"), ["name"]
    )
    matches_df = index.within(
        spark.createDataFrame(probes, "name string, pattern bigint"), radius
    )
    pairs = [
        (name, a, b, (a ^ b).bit_count())
        for name, a in probes
        for group, b in rows
        if group == name
    ]
    columns = "name", "pattern", "neighbor_pattern", "dist2"
    assert_same_rows(
        matches_df.select(*columns).collect(),
        [pair for pair in pairs if pair[3] <= radius],
    )


@pytest.fixture
def measured_pairs(monkeypatch):
    """Record the number of candidate pairs compared in each search step."""
    counts = []
    original_candidates = HammingIndex.candidates

    def candidates_spy(index, probes, radius):
        counts.append(original_candidates(index, probes, radius).count())
        return original_candidates(index, probes, radius)

    monkeypatch.setattr(HammingIndex, "candidates", candidates_spy)
    return counts


def test_candidate_pairs_grow_subquadratically_with_pattern_count(
    spark, generated_tables, measured_pairs
):
    sizes = []
    for scale in ("sf0.01", "sf0.1"):
        measured_pairs.clear()
        neighbors.knn_leave_one_out_sweep(spark, str(generated_tables / scale), [10])
        n_patterns = (
            inputs.read_labelled_rows(spark, str(generated_tables / scale))
            .select("pattern")
            .distinct()
            .count()
        )
        sizes.append((n_patterns, sum(measured_pairs)))
    pattern_growth, pair_growth = np.divide(sizes[1], sizes[0])
    assert pattern_growth > 4 and pair_growth < pattern_growth**1.5
    assert sizes[1][1] < 0.1 * sizes[1][0] ** 2


def test_approx_neighbors_have_high_recall_with_fewer_comparisons(
    spark, generated_tables, measured_pairs
):
    data_dir = str(generated_tables / "sf0.1")
    train_patterns, test_patterns = (
        {m.row_id: m.pattern for m in split}
        for split in slow.holdout_split(slow.load_valid_members(data_dir))
    )
    train_array = np.array(list(train_patterns.values()))
    kth_distance = {
        pattern: np.partition(np.bitwise_count(train_array ^ pattern), 9)[9]
        for pattern in set(test_patterns.values())
    }

    def measure_recall_and_cost(pairs):
        cost, pairs = (
            sum(measured_pairs),
            pairs.select("row_id", "neighbor_id", "dist2").distinct().collect(),
        )
        measured_pairs.clear()
        assert sorted(pair.row_id for pair in pairs) == sorted([*test_patterns] * 10)
        assert all(
            (test_patterns[row_id] ^ train_patterns[neighbor_id]).bit_count() == dist2
            for row_id, neighbor_id, dist2 in pairs
        )
        return (
            np.mean(
                [
                    dist2 <= kth_distance[test_patterns[row_id]]
                    for row_id, _, dist2 in pairs
                ]
            ),
            cost,
        )

    df = inputs.read_holdout_rows(spark, data_dir)
    exact_recall, exact_cost = measure_recall_and_cost(
        find_nearest_rows(df.where("NOT is_test"), df.where("is_test"))
    )
    approx_recall, approx_cost = measure_recall_and_cost(
        neighbors.approx_knn_neighbors(spark, data_dir)
    )
    assert exact_recall == 1 and approx_recall >= 0.9 and approx_cost < exact_cost / 2


def test_approx_accuracy_is_sampled_and_within_tolerance_for_large_table(
    spark, generated_tables
):
    data_dir = str(generated_tables / "sf0.1")
    exact = dict(
        neighbors.knn_leave_one_out_sweep(spark, data_dir, range(2, 9))
        .select("k", "accuracy")
        .collect()
    )
    for k, n_rows, estimate in neighbors.approx_knn_accuracy(spark, data_dir).collect():
        assert n_rows > 25_000 and 0 < abs(estimate - exact[k]) < 0.02
