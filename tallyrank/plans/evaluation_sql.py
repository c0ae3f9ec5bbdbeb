"""Independent DuckDB SQL reference queries for the jobs in `tallyrank.plans.evaluation`."""

from tallyrank.plans.shared_sql import (
    ACCURACY_AND_KAPPA,
    CONFUSION_AGGREGATES,
    SCORES_CTE,
)

_MODEL_KEYS = "study_id, learner, setting"


def _kappa_sql(keys: str) -> str:
    return f"""WITH {SCORES_CTE},
        chance AS (SELECT {keys}, sum(a.n * p.n) AS pairs
                   FROM (SELECT {keys}, actual AS class, count(*) AS n FROM scores GROUP BY ALL) a
                   JOIN (SELECT {keys}, predicted AS class, count(*) AS n FROM scores GROUP BY ALL) p
                   USING ({keys}, class)
                   GROUP BY ALL),
        observed AS (SELECT {keys}, count(*) AS n, avg((actual = predicted)::INT) AS accuracy FROM scores GROUP BY ALL)
        SELECT {keys}, n, accuracy, (accuracy - pe) / nullif(1 - pe, 0) AS kappa
        FROM (SELECT *, coalesce(pairs, 0) / (n * n) AS pe FROM observed LEFT JOIN chance USING ({keys}))"""


def _confusion_cells_sql(actuals: str, predictions: str) -> str:
    return f"""SELECT {_MODEL_KEYS}, actual, predicted, count(score_id) AS n
               FROM (SELECT * FROM ({actuals}) JOIN ({predictions}) USING ({_MODEL_KEYS}))
               LEFT JOIN scores USING ({_MODEL_KEYS}, actual, predicted) GROUP BY ALL"""


CONFUSION_COUNTS = f"""WITH {SCORES_CTE},
    classes AS (SELECT DISTINCT {_MODEL_KEYS}, unnest([actual, predicted]) AS class FROM scores)
    {_confusion_cells_sql(*(f"SELECT {_MODEL_KEYS}, class AS {side} FROM classes" for side in ("actual", "predicted")))}"""

CROSS_TABLE = f"""WITH {SCORES_CTE},
    cells AS ({_confusion_cells_sql(*(f"SELECT DISTINCT {_MODEL_KEYS}, {side} FROM scores" for side in ("actual", "predicted")))})
    SELECT *, (sum(n) OVER (PARTITION BY {_MODEL_KEYS}, actual))::BIGINT AS row_total,
           (sum(n) OVER (PARTITION BY {_MODEL_KEYS}, predicted))::BIGINT AS column_total,
           (sum(n) OVER (PARTITION BY {_MODEL_KEYS}))::BIGINT AS table_total,
           n / row_total AS row_share, n / column_total AS column_share, n / table_total AS table_share,
           pow(n - row_total * column_total / table_total, 2) / (row_total * column_total / table_total) AS chi_square
    FROM cells"""

CLASSIFICATION_METRICS = f"""WITH {SCORES_CTE}
    SELECT *, {ACCURACY_AND_KAPPA}, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
           (sensitivity + specificity) / 2 AS balanced_accuracy, tp / nullif(tp + fp, 0) AS ppv,
           tn / nullif(tn + fn, 0) AS npv, (tp + fn) / (tp + fp + fn + tn) AS prevalence,
           tp / (tp + fp + fn + tn) AS detection_rate, (tp + fp) / (tp + fp + fn + tn) AS detection_prevalence
    FROM (SELECT {_MODEL_KEYS}, {CONFUSION_AGGREGATES} FROM scores GROUP BY ALL)"""

POOLED_KAPPA = _kappa_sql(_MODEL_KEYS)
RESAMPLE_KAPPA = _kappa_sql(f"{_MODEL_KEYS}, resample_no")

RESAMPLE_SUMMARY = f"""
    SELECT *, row_number() OVER (PARTITION BY study_id, learner
                                 ORDER BY round(mean_kappa, 9) DESC NULLS LAST, setting) = 1 AS is_best
    FROM (SELECT {_MODEL_KEYS}, count(*)::INT AS n_resamples, count(kappa)::INT AS n_kappas,
                 avg(accuracy) AS mean_accuracy, stddev_samp(accuracy) AS sd_accuracy,
                 avg(kappa) AS mean_kappa, stddev_samp(kappa) AS sd_kappa
          FROM ({RESAMPLE_KAPPA}) GROUP BY ALL)"""

PAIRED_MODEL_COMPARISON = f"""WITH {SCORES_CTE},
    verdicts AS (SELECT *, actual = predicted AS is_right FROM scores
                 QUALIFY row_number() OVER (PARTITION BY {_MODEL_KEYS}, resample_no, case_id
                                            ORDER BY scored_at DESC, score_id DESC) = 1)
    SELECT *, (only_a_right - only_b_right) / (both_right + only_a_right + only_b_right + both_wrong) AS accuracy_gap
    FROM (SELECT study_id, a.learner AS learner_a, a.setting AS setting_a,
                 b.learner AS learner_b, b.setting AS setting_b,
                 count(*) FILTER (a.is_right AND b.is_right) AS both_right,
                 count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
                 count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
                 count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
          FROM verdicts a JOIN verdicts b USING (study_id, resample_no, case_id)
          WHERE (a.learner, a.setting) < (b.learner, b.setting) GROUP BY ALL)"""
