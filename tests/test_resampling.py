"""Tests for the invariants of cross-validation folds, bootstrap resamples and holdout splits."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from tallyrank.operators import resampling
from tests.comparison import assert_same_rows
from tests.sessions import configured

N = 5003
TOLERANCE = 2 / math.sqrt(N)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(N).selectExpr(
        "id * id - 1000 AS row_id", "int(id % 7 < 3) AS label", "id % 11 AS pattern"
    )


def _assert_balanced(folds):
    for label in (0, 1):
        sizes = Counter(row.fold for row in folds if row.label == label)
        assert sorted(sizes) == list(range(1, 11))
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_folds_are_balanced_and_shuffled(rows):
    folds = sorted(
        resampling.stratified_folds(rows).collect(),
        key=lambda row: (row.label, row.row_id),
    )
    assert len(folds) == N
    _assert_balanced(folds)
    assert sum(a.fold == b.fold for a, b in pairwise(folds)) / N == pytest.approx(
        0.1, abs=TOLERANCE
    )


def test_repeated_folds_are_independent(rows):
    repeats = defaultdict(list)
    for row in resampling.repeated_folds(rows).orderBy("row_id").collect():
        repeats[row.repeat_no].append(row)
    assert sorted(repeats) == list(range(1, 11))
    for folds in repeats.values():
        _assert_balanced(folds)
    for a, b in combinations(
        [[row.fold for row in folds] for folds in repeats.values()], 2
    ):
        assert max(Counter(zip(a, b)).values()) / N < 0.01 + TOLERANCE


def test_bootstrap_makes_exactly_n_independent_draws(rows):
    splits_pdf = resampling.bootstrap_splits(rows).toPandas()
    assert (splits_pdf.is_test == (splits_pdf.n_draws == 0)).all()
    draw_counts = splits_pdf.pivot(
        index="row_id", columns="resample_no", values="n_draws"
    )
    assert draw_counts.shape == (N, 25)
    assert (draw_counts.sum() == N).all()
    assert (draw_counts == 0).mean().tolist() == pytest.approx(
        [math.exp(-1)] * 25, abs=TOLERANCE
    )
    frequencies = splits_pdf.n_draws.value_counts(normalize=True)
    assert [frequencies[k] for k in range(5)] == pytest.approx(
        [1 / math.e / math.factorial(k) for k in range(5)], abs=0.005
    )
    for a, b in combinations(draw_counts, 2):
        assert (draw_counts[a] + draw_counts[b] == 0).mean() == pytest.approx(
            math.exp(-2), abs=TOLERANCE
        )


@pytest.mark.parametrize("n", [0, 1, 40])
def test_bootstrap_handles_empty_and_small_inputs(spark, n):
    splits_df = resampling.bootstrap_splits(spark.range(n).toDF("row_id"), times=3)
    totals = splits_df.groupBy("resample_no").sum("n_draws").collect()
    assert dict(totals) == (dict.fromkeys((1, 2, 3), n) if n else {})


@pytest.mark.parametrize(
    "draw",
    [
        resampling.stratified_folds,
        resampling.bootstrap_splits,
        resampling.random_halves,
    ],
)
def test_resampling_does_not_depend_on_partitioning(spark, rows, draw):
    rows = rows.where("row_id < 90000")
    expected = draw(rows).collect()
    with configured(spark, {"spark.sql.shuffle.partitions": 17}):
        assert sorted(draw(rows.repartition(3, "pattern")).collect()) == sorted(
            expected
        )


def test_mark_holdout_matches_holdout_split(rows):
    numbered = resampling.holdout_split(rows).orderBy("row_id").collect()
    assert [(row.row_no, row.is_test) for row in numbered] == [
        (i, i > N * 335 // 435) for i in range(1, N + 1)
    ]
    marked = resampling.mark_holdout(rows).orderBy("row_id").collect()
    assert [row.is_test for row in marked] == [row.is_test for row in numbered]


def test_fold_counts_match_counts_from_expanded_splits(rows):
    folds_df = resampling.stratified_folds(rows)
    expected_df = resampling.split_counts(
        resampling.fold_splits(folds_df), "NOT is_test", "is_test", ["fold"]
    )
    assert_same_rows(resampling.fold_counts(folds_df).collect(), expected_df.collect())
