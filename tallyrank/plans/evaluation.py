"""Jobs that evaluate and compare the models in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.votes import PARTIES
from tallyrank.operators import metrics
from tallyrank.sources.tables import PREDICTION_LOG

MODEL_KEYS = ("study_id", "learner", "setting")
POSITIVE_CLASS = PARTIES[1]
IS_SCORED = "actual IS NOT NULL AND predicted IS NOT NULL"


def _read_distinct_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and deduplicate the log's scored rows. Rows with the same ``score_id`` are exact duplicates."""
    scored = PREDICTION_LOG.read(spark, data_dir).where(IS_SCORED)
    return scored.select(
        "score_id", *MODEL_KEYS, *columns, "actual", "predicted"
    ).distinct()


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's square confusion matrix of actual versus predicted classes."""
    return metrics.confusion_counts(
        metrics.count_cells(_read_distinct_scores(spark, data_dir), MODEL_KEYS),
        MODEL_KEYS,
    )


def cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's contingency table with marginal totals, proportions and chi-square contributions."""
    return metrics.cross_table(
        metrics.count_cells(_read_distinct_scores(spark, data_dir), MODEL_KEYS),
        MODEL_KEYS,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, kappa, sensitivity, specificity and related rates for each model."""
    return metrics.classification_metrics(
        metrics.binary_outcomes(
            _read_distinct_scores(spark, data_dir), POSITIVE_CLASS, MODEL_KEYS
        )
    )


def accuracy_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy confidence interval, and test for above-baseline accuracy and error asymmetry."""
    return metrics.accuracy_significance(
        metrics.binary_outcomes(
            _read_distinct_scores(spark, data_dir), POSITIVE_CLASS, MODEL_KEYS
        ),
        MODEL_KEYS,
    )


def pooled_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's multiclass accuracy and Cohen's kappa, pooled over all its resamples."""
    return metrics.cohen_kappa(_read_distinct_scores(spark, data_dir), MODEL_KEYS)


def resample_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and Cohen's kappa per model and resample."""
    return metrics.cohen_kappa(
        _read_distinct_scores(spark, data_dir, "resample_no"),
        [*MODEL_KEYS, "resample_no"],
    )


def resample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's metrics over its resamples, and flag the best setting per study and learner."""
    summary = metrics.resample_summary(resample_kappa(spark, data_dir), MODEL_KEYS)
    return metrics.mark_best(
        summary, "mean_kappa", ["setting"], ["study_id", "learner"]
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models in a study on their shared cases, using the latest prediction for each case."""
    scored = PREDICTION_LOG.read(spark, data_dir).where(IS_SCORED)
    latest_is_correct = F.expr(
        "max_by(actual = predicted, struct(scored_at, score_id)) AS is_right"
    )
    outcomes = scored.groupBy(*MODEL_KEYS, "resample_no", "case_id").agg(
        latest_is_correct
    )
    return metrics.paired_outcomes(
        outcomes, ["learner", "setting"], ["resample_no", "case_id"], ["study_id"]
    )
