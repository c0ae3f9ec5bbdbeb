"""Brute-force DuckDB reference queries for `tallyrank.plans.neighbors`. Intended for small tables."""

from tallyrank.functions.votes import VOTES
from tallyrank.plans.shared_sql import (
    ACCURACY_AND_KAPPA,
    HOLDOUT_CTE,
    NEIGHBOR_VOTE,
    CONFUSION_AGGREGATES,
    SHEETS_CTE,
    VALID_RECORDS_CTE,
    neighbor_pairs_cte,
)

_HOLDOUT_PAIRS = f"""WITH {VALID_RECORDS_CTE}, {HOLDOUT_CTE},
    {neighbor_pairs_cte("holdout", "holdout", "row_id", "a.is_test AND NOT b.is_test")}"""


def _predictions_per_k_sql(ks: str) -> str:
    return f"""SELECT k::INT AS k, party AS actual, {NEIGHBOR_VOTE}
               FROM pairs JOIN usable ON test_id = row_id JOIN unnest({ks}) grid(k) ON nearness <= k
               GROUP BY k, test_id, party"""


NEIGHBOR_PATTERNS = f"""{_HOLDOUT_PAIRS}
    SELECT test_id AS row_id, min(neighbor_id) AS neighbor_id, count(*) AS n_neighbors, dist2
    FROM pairs JOIN usable ON pairs.neighbor_id = usable.row_id WHERE nearness <= 10
    GROUP BY test_id, dist2, {", ".join(VOTES)}"""

HOLDOUT_PREDICTIONS = f"""{_HOLDOUT_PAIRS}
    SELECT row_id, party AS actual, {NEIGHBOR_VOTE}, max(dist2) AS radius
    FROM holdout LEFT JOIN pairs ON test_id = row_id AND nearness <= 10 WHERE is_test GROUP BY row_id, party"""

SHEET_PREDICTIONS = f"""WITH {VALID_RECORDS_CTE}, {SHEETS_CTE}, {neighbor_pairs_cte("sheets", "usable", "sheet_id")}
    SELECT sheet_id, {NEIGHBOR_VOTE}
    FROM sheets LEFT JOIN pairs ON test_id = sheet_id AND nearness <= 10 GROUP BY sheet_id"""

LEAVE_ONE_OUT_SCORES = f"""WITH {VALID_RECORDS_CTE}, {neighbor_pairs_cte("usable", "usable", "row_id", "a.row_id <> b.row_id")}
    SELECT *, {ACCURACY_AND_KAPPA} FROM (SELECT k, {CONFUSION_AGGREGATES} FROM ({_predictions_per_k_sql("range(1, 21)")}) GROUP BY k)"""

REFITTED_CONFUSION_COUNTS = f"""WITH
    best AS ({_HOLDOUT_PAIRS}
             SELECT k FROM ({_predictions_per_k_sql("[5, 7, 9]")})
             GROUP BY k ORDER BY count(*) FILTER (actual = predicted) DESC, k LIMIT 1),
    refitted AS (WITH {VALID_RECORDS_CTE}, {neighbor_pairs_cte("usable", "usable", "row_id")} {_predictions_per_k_sql("[5, 7, 9]")}),
    cells AS (SELECT * FROM best, unnest(['democrat', 'republican']) a(actual),
                                  unnest(['democrat', 'republican']) p(predicted))
    SELECT k, actual, predicted, count(refitted.k) AS n_rows
    FROM cells LEFT JOIN refitted USING (k, actual, predicted) GROUP BY ALL"""

HOLDOUT_SCORES_BY_CHAMBER = f"""WITH {VALID_RECORDS_CTE},
    split AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY chamber) * 335 // 435 AS n_train,
               row_number() OVER (PARTITION BY chamber ORDER BY row_id) > n_train AS is_test
        FROM usable WHERE chamber IS NOT NULL),
    {neighbor_pairs_cte("split", "split", "row_id", "a.chamber = b.chamber AND a.is_test AND NOT b.is_test")},
    scored AS (SELECT chamber, n_train, party AS actual, {NEIGHBOR_VOTE}
               FROM pairs JOIN split ON test_id = row_id WHERE nearness <= 10 GROUP BY chamber, n_train, row_id, party)
    SELECT chamber, n_train, tp + fp + fn + tn AS n_test, tp + tn AS n_correct, {ACCURACY_AND_KAPPA}
    FROM (SELECT chamber, n_train, {CONFUSION_AGGREGATES} FROM scored GROUP BY chamber, n_train)"""
