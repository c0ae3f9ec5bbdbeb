"""DuckDB batch queries that reproduce the final output of the jobs in `tallyrank.streaming.votes`."""

from tallyrank.functions.votes import VOTES
from tallyrank.plans import neighbors_sql
from tallyrank.plans.shared_sql import (
    ACCURACY_AND_KAPPA,
    CONFUSION_AGGREGATES,
    SCORES_CTE,
    VOTE_FIELDS_CTES,
)

SHEET_PREDICTIONS = neighbors_sql.SHEET_PREDICTIONS

VOTE_TALLIES = f"""WITH {VOTE_FIELDS_CTES}
    SELECT party, vote_name, count(*) FILTER (vote = 'y') AS n_yes, count(*) FILTER (vote = 'n') AS n_no,
           count(*) FILTER (vote = '?') AS n_unknown
    FROM (SELECT fields[1] AS party, unnest({list(VOTES)}) AS vote_name, unnest(fields[2:]) AS vote FROM accepted)
    GROUP BY party, vote_name"""

DAILY_MODEL_QUALITY = f"""WITH {SCORES_CTE}
    SELECT *, {ACCURACY_AND_KAPPA}
    FROM (SELECT study_id, learner, setting, scored_at::DATE AS score_day, {CONFUSION_AGGREGATES} FROM scores GROUP BY ALL)"""
