"""Independent DuckDB SQL reference queries for `tallyrank.plans.stored_models`."""

from tallyrank.functions.votes import VOTES
from tallyrank.plans.shared_sql import SHEETS_CTE, VALID_RECORDS_CTE


def _feature_values_cte(source_table: str, id_col: str) -> str:
    """Build the ``facts`` CTE, which unpivots ``source_table`` to one row per record and feature."""
    feature_structs = ", ".join(
        f"{{'feature': '{vote}_{suffix}', 'feature_value': ({vote} = '{suffix[0]}')::INT}}"
        for vote in VOTES
        for suffix in ("yes", "no")
    )
    return f"facts AS MATERIALIZED (SELECT {id_col} AS id, unnest([{feature_structs}], recursive := true) FROM {source_table})"


_VOTES = """reached(id, node_id) AS (
        SELECT id, node_id FROM (SELECT DISTINCT id FROM facts), tree_nodes WHERE parent_id IS NULL
        UNION ALL
        SELECT r.id, n.node_id FROM reached r JOIN tree_nodes n ON n.parent_id = r.node_id
        JOIN facts f ON f.id = r.id AND f.feature = n.feature AND f.feature_value = n.feature_value),
    votes AS (SELECT * FROM reached JOIN tree_nodes USING (node_id) WHERE leaf_party IS NOT NULL)"""

STORED_TREE_PREDICTIONS = f"""WITH RECURSIVE {SHEETS_CTE}, {_feature_values_cte("sheets", "sheet_id")}, {_VOTES},
    totals AS (SELECT id, model_name, leaf_party, sum(trial_weight) AS total, count(*) AS n,
                      max(total) OVER (PARTITION BY id, model_name) - total <= 1e-9 AS leads
               FROM votes GROUP BY id, model_name, leaf_party)
    SELECT id AS sheet_id, model_name, min(leaf_party) FILTER (leads) AS predicted,
           arg_min(total, leaf_party) FILTER (leads) AS winning_weight, sum(n)::INT AS n_leaves
    FROM totals GROUP BY id, model_name"""

STORED_RULE_PREDICTIONS = f"""WITH {SHEETS_CTE}, {_feature_values_cte("sheets", "sheet_id")},
    tests AS (SELECT rule_id, len(conditions) AS n_tests, unnest(conditions, recursive := true) FROM model_rules),
    matched AS (SELECT id, model_rules.* FROM model_rules JOIN (
                    SELECT id, rule_id FROM tests JOIN facts USING (feature, feature_value)
                    GROUP BY id, rule_id, n_tests HAVING count(*) = n_tests) USING (rule_id)),
    cases AS (SELECT id, model_name, count(rule_id)::INT AS n_matched
              FROM (SELECT DISTINCT sheet_id AS id, model_name FROM sheets, model_rules)
              LEFT JOIN matched USING (id, model_name) GROUP BY id, model_name),
    votes AS (SELECT * FROM matched UNION ALL
              SELECT id, model_rules.* FROM cases JOIN model_rules USING (model_name)
              WHERE n_matched = 0 AND len(conditions) = 0),
    leaders AS (SELECT id, model_name, party, sum(confidence) AS total FROM votes GROUP BY id, model_name, party
                QUALIFY max(total) OVER (PARTITION BY id, model_name) - total <= 1e-9)
    SELECT id AS sheet_id, model_name, min(party) AS predicted, arg_min(total, party) AS winning_weight, n_matched
    FROM cases LEFT JOIN leaders USING (id, model_name) GROUP BY id, model_name, n_matched"""

ENSEMBLE_PREFIX_SCORES = f"""WITH RECURSIVE {VALID_RECORDS_CTE}, {_feature_values_cte("usable", "row_id")}, {_VOTES},
    prefixes AS (SELECT DISTINCT model_name, trial_no FROM tree_nodes),
    leaders AS (SELECT id, p.model_name, p.trial_no, leaf_party, sum(trial_weight) AS total
                FROM prefixes p JOIN votes v ON v.model_name = p.model_name AND v.trial_no <= p.trial_no
                GROUP BY 1, 2, 3, 4
                QUALIFY max(total) OVER (PARTITION BY id, p.model_name, p.trial_no) - total <= 1e-9),
    hits AS (SELECT id, model_name, trial_no FROM leaders JOIN usable ON id = row_id
             GROUP BY id, model_name, trial_no, party HAVING min(leaf_party) = party)
    SELECT model_name, trial_no, (SELECT count(*) FROM usable) AS n_rows, count(id) AS n_correct,
           count(id) / (SELECT nullif(count(*), 0) FROM usable) AS accuracy
    FROM prefixes LEFT JOIN hits USING (model_name, trial_no) GROUP BY model_name, trial_no"""
