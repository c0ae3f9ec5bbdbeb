"""Confusion matrices, agreement statistics and significance tests for any number of models at once.

Scored rows have ``actual`` and ``predicted`` columns. Every operator first aggregates them to cell
counts, so windows and arrays only hold the cells of one matrix, never the underlying rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.beta import beta_cdf, beta_quantile
from tallyrank.functions.rates import RATES, chi_square, rates

_SMALLEST_P_VALUE = 1e-300
_FLOAT_TOLERANCE = 1e-12


def _snap_to_zero(sql: str) -> str:
    return f"IF(abs({sql}) < {_FLOAT_TOLERANCE}, 0D, {sql})"


def count_cells(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``n`` for each observed combination of ``actual`` and ``predicted``."""
    return scored.groupBy(*by, "actual", "predicted").agg(F.expr("count(*) AS n"))


def _with_empty_cells(
    cells: DataFrame, by: Sequence[str], actual_sql: str, predicted_sql: str
) -> DataFrame:
    """Zero-fill each matrix over the row and column labels returned by the two SQL aggregates."""
    classes = cells.groupBy(*by).agg(
        F.expr(f"{actual_sql} AS actuals"), F.expr(f"{predicted_sql} AS predictions")
    )
    rows = classes.selectExpr(*by, "explode(actuals) AS actual", "predictions")
    grid = rows.selectExpr(
        *by, "actual", "explode(predictions) AS predicted", "0L AS n"
    )
    return (
        cells.unionByName(grid)
        .groupBy(*by, "actual", "predicted")
        .agg(F.expr("sum(n) AS n"))
    )


def confusion_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build square confusion matrices over all actual and predicted classes, including empty cells."""
    classes = "array_union(collect_set(actual), collect_set(predicted))"
    return _with_empty_cells(cells, by, classes, classes)


def cross_table(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cell with its marginal totals, row, column and table proportions, and chi-square contribution."""
    margins = {"row": ["actual"], "column": ["predicted"], "table": []}
    totals = {
        f"{name}_total": F.sum("n").over(Window.partitionBy(*by, *keys))
        for name, keys in margins.items()
    }
    return (
        _with_empty_cells(cells, by, "collect_set(actual)", "collect_set(predicted)")
        .withColumns(totals)
        .selectExpr("*", *(f"n / {name}_total AS {name}_share" for name in margins))
        .withColumn("chi_square", chi_square("n", *totals))
    )


def binary_outcomes(
    scored: DataFrame, pos_label: str, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, treating every class except ``pos_label`` as negative."""
    actual = F.col("actual") == pos_label
    predicted = F.col("predicted") == pos_label
    return scored.groupBy(*by).agg(
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )


def pattern_outcomes(
    predictions: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute `binary_outcomes` from patterns with a 0/1 ``predicted``, ``test_negatives`` and ``test_positives``.

    Every ``by`` key in ``groups`` gets a row, even if it has no predictions.
    """
    if groups is not None:
        predictions = predictions.unionByName(groups, allowMissingColumns=True)
    return predictions.groupBy(*by).agg(
        F.expr("sum(IF(predicted = 1, test_positives, 0)) AS tp"),
        F.expr("sum(IF(predicted = 1, test_negatives, 0)) AS fp"),
        F.expr("sum(IF(predicted = 0, test_positives, 0)) AS fn"),
        F.expr("sum(IF(predicted = 0, test_negatives, 0)) AS tn"),
    )


def outcome_cells(
    outcomes: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row of outcomes into four confusion matrix cells. ``classes`` is (negative, positive)."""
    neg, pos = (f"'{name}'" for name in classes)
    cells = f"{neg}, {neg}, tn, {neg}, {pos}, fp, {pos}, {neg}, fn, {pos}, {pos}, tp"
    return outcomes.selectExpr(*by, f"stack(4, {cells}) AS (actual, predicted, n)")


def classification_metrics(outcomes: DataFrame) -> DataFrame:
    """Add a column to ``outcomes`` for each rate in `tallyrank.functions.rates`."""
    return outcomes.select("*", *rates(*RATES))


def _exact_tests(
    n: pd.Series, n_correct: pd.Series, guess_rate: pd.Series, mcnemar: pd.Series
) -> pd.DataFrame:
    """Compute the 95% Clopper-Pearson interval and the accuracy and McNemar p-values for a batch of models."""
    successes = n_correct.to_numpy(float)
    failures = (n - n_correct).to_numpy(float)
    alpha = np.maximum(successes, 1)
    beta = np.maximum(failures, 1)
    return pd.DataFrame(
        {
            "low": np.where(
                successes == 0, 0, beta_quantile(0.025, alpha, failures + 1)
            ),
            "high": np.where(
                failures == 0, 1, beta_quantile(0.975, successes + 1, beta)
            ),
            "accuracy_p": np.where(
                successes == 0,
                1,
                beta_cdf(guess_rate.to_numpy(float), alpha, failures + 1),
            ),
            "mcnemar_p": np.sqrt(mcnemar.astype(float) / 2).map(math.erfc),
        }
    )


def accuracy_significance(
    outcomes: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact accuracy interval, a binomial test against the no-information rate, and McNemar's test."""
    counts = outcomes.selectExpr("*", "tp + fp + fn + tn AS n").where("n > 0")
    counts = counts.selectExpr(
        *keep_cols,
        "n",
        "tp + tn AS n_correct",
        "greatest(tp + fn, fp + tn) / n AS no_information_rate",
        "try_divide(IF(fp = fn, 0D, pow(abs(fp - fn) - 1, 2)), fp + fn) AS mcnemar",
    )
    tests_udf = F.pandas_udf(
        _exact_tests, "low double, high double, accuracy_p double, mcnemar_p double"
    )
    return counts.withColumn(
        "test", tests_udf("n", "n_correct", "no_information_rate", "mcnemar")
    ).selectExpr(
        *keep_cols,
        "n",
        "n_correct",
        "test.low AS accuracy_low",
        "test.high AS accuracy_high",
        "no_information_rate",
        f"IF(test.accuracy_p < {_SMALLEST_P_VALUE}, 0D, test.accuracy_p) AS accuracy_p",
        "mcnemar",
        f"IF(test.mcnemar_p < {_SMALLEST_P_VALUE}, 0D, test.mcnemar_p) AS mcnemar_p",
    )


def cohen_kappa(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``accuracy`` and unweighted multiclass ``kappa``. Kappa is null if only one class occurs."""
    unpivoted = scored.selectExpr(
        *by,
        "actual = predicted AS agrees",
        "stack(2, actual, true, predicted, false) AS (class, is_actual)",
    )
    class_counts = unpivoted.groupBy(*by, "class").agg(
        F.expr("count_if(is_actual) AS n_actual"),
        F.expr("count_if(NOT is_actual) AS n_predicted"),
        F.expr("count_if(is_actual AND agrees) AS n_agreed"),
    )
    totals = class_counts.groupBy(*by).agg(
        F.expr("sum(n_actual) AS n"),
        F.expr("double(sum(n_agreed)) AS agreed"),
        F.expr("sum(double(n_actual) * n_predicted) AS by_chance"),
    )
    kappa = _snap_to_zero(
        "try_divide(agreed * n - by_chance, double(n) * n - by_chance)"
    )
    return totals.selectExpr(*by, "n", "agreed / n AS accuracy", f"{kappa} AS kappa")


def resample_summary(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean and sample standard deviation of ``accuracy`` and ``kappa`` across resamples."""
    statistics = (
        F.expr(f"{_snap_to_zero(f'{agg_func}({metric})')} AS {prefix}_{metric}")
        for metric in ("accuracy", "kappa")
        for prefix, agg_func in (("mean", "avg"), ("sd", "stddev_samp"))
    )
    counts = F.expr("int(count(*)) AS n_resamples"), F.expr(
        "int(count(kappa)) AS n_kappas"
    )
    return scores.groupBy(*by).agg(*counts, *statistics)


def mark_best(
    summary: DataFrame,
    metric: str,
    complexity_order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag each group's highest ``metric`` (to nine decimals) as ``is_best``. Ties go to the simplest model."""
    window = Window.partitionBy(*by).orderBy(
        F.round(metric, 9).desc_nulls_last(), *complexity_order
    )
    return summary.withColumn("is_best", F.row_number().over(window) == 1)


def paired_outcomes(
    results: DataFrame,
    model_cols: Sequence[str],
    sample_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare models pairwise on the samples both scored. ``results`` has one ``is_right`` per model and sample.

    Samples with the same profile of per-model results are aggregated first, so the model pairs that
    make up the output are generated once per profile instead of once per sample.
    """
    profile = F.sort_array(F.collect_list(F.struct(*model_cols, "is_right"))).alias(
        "profile"
    )
    profiles = (
        results.groupBy(*by, *sample_cols).agg(profile).groupBy(*by, "profile").count()
    )
    exploded = profiles.selectExpr("*", "posexplode(profile) AS (position, a)")
    pairs = exploded.selectExpr(
        *by, "count", "a", "explode(slice(profile, position + 2, size(profile))) AS b"
    )
    outcomes = pairs.groupBy(
        *by, *(F.expr(f"{side}.{c} AS {c}_{side}") for side in "ab" for c in model_cols)
    ).agg(
        F.expr("sum(IF(a.is_right AND b.is_right, count, 0)) AS both_right"),
        F.expr("sum(IF(a.is_right AND NOT b.is_right, count, 0)) AS only_a_right"),
        F.expr("sum(IF(b.is_right AND NOT a.is_right, count, 0)) AS only_b_right"),
        F.expr("sum(IF(a.is_right OR b.is_right, 0, count)) AS both_wrong"),
    )
    accuracy_gap = "(only_a_right - only_b_right) / (both_right + only_a_right + only_b_right + both_wrong)"
    return outcomes.selectExpr("*", f"{accuracy_gap} AS accuracy_gap")
