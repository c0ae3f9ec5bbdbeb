"""Tests for exact binomial tail probabilities and confidence intervals, from small samples to trillions of cases."""

import math
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.functions.beta import beta_cdf, beta_quantile
from tallyrank.operators import metrics
from tallyrank.plans import evaluation
from tests.brute_force import binomial_cdf, rate_with_tail
from tests.comparison import assert_same_rows

CONFUSION_COUNTS_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


def _to_arrays(*values):
    return (np.array([value], float) for value in values)


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(1, 150), st.integers(1, 150), st.integers(1, 99))
def test_beta_cdf_matches_binomial_tail(a, b, percent):
    n, p = a + b - 1, Fraction(percent, 100)
    tail = sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(a, n + 1))
    assert beta_cdf(*_to_arrays(p, a, b))[0] == pytest.approx(
        float(tail), rel=1e-10, abs=1e-305
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.sampled_from([0.025, 0.75, 0.975]), st.floats(1, 1e6), st.floats(0.5, 1e6))
def test_beta_quantile_inverts_cdf(probability, a, b):
    quantile = beta_quantile(probability, *_to_arrays(a, b))
    assert beta_cdf(quantile, *_to_arrays(a, b))[0] == pytest.approx(
        probability, abs=1e-8
    )


def test_metrics_and_significance_match_known_values(spark):
    confusion_counts = spark.createDataFrame([(38, 7, 3, 52)], CONFUSION_COUNTS_SCHEMA)
    expected_metrics = (
        0.9,
        0.796334,
        0.926829,
        0.881356,
        0.904093,
        0.844444,
        0.945455,
        0.41,
        0.38,
        0.45,
    )
    assert metrics.classification_metrics(confusion_counts).first()[
        4:
    ] == pytest.approx(expected_metrics, abs=1e-6)
    expected_stats = (100, 90, 0.823777, 0.950995, 0.59, 6.546e-12, 0.9, 0.342782)
    assert tuple(
        metrics.accuracy_significance(confusion_counts).first()
    ) == pytest.approx(expected_stats, rel=1e-4, abs=0)


def test_large_counts_do_not_overflow_or_lose_precision(spark):
    confusion_counts = spark.createDataFrame(
        [(4 * 10**12, 10**12, 10**12, 4 * 10**12)], CONFUSION_COUNTS_SCHEMA
    )
    assert metrics.classification_metrics(
        confusion_counts
    ).first().kappa == pytest.approx(0.6)
    row = metrics.accuracy_significance(confusion_counts).first()
    margin = NormalDist().inv_cdf(0.975) * math.sqrt(0.8 * 0.2 / 1e13)
    assert (0.8 - row.accuracy_low, row.accuracy_high - 0.8) == pytest.approx(
        (margin, margin), rel=1e-4
    )
    assert (row.accuracy_p, row.mcnemar, row.mcnemar_p) == (0, 0, 1)


def test_significance_of_logged_models(spark, odd_dir):
    expected = []
    for *model_key, tp, fp, fn, tn in (
        row[:7] for row in evaluation.classification_metrics(spark, odd_dir).collect()
    ):
        n, n_correct = tp + fp + fn + tn, tp + tn
        ci_bounds = rate_with_tail(n_correct - 1, n, 0.975), rate_with_tail(
            n_correct, n, 0.025
        )
        baseline = max(tp + fn, fp + tn) / n
        mcnemar = (
            None
            if fp + fn == 0
            else 0.0 if fp == fn else (abs(fp - fn) - 1) ** 2 / (fp + fn)
        )
        mcnemar_p = (
            None if mcnemar is None else 2 * NormalDist().cdf(-math.sqrt(mcnemar))
        )
        expected.append(
            (
                *model_key,
                n,
                n_correct,
                *ci_bounds,
                baseline,
                binomial_cdf(n - n_correct, n, 1 - baseline),
                mcnemar,
                mcnemar_p,
            )
        )
    assert_same_rows(
        evaluation.accuracy_significance(spark, odd_dir).collect(), expected
    )
