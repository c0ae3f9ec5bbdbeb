"""Independent DuckDB SQL reference queries for the `tallyrank.plans.vote_data` jobs that use no random sampling."""

from tallyrank.functions.votes import VOTES
from tallyrank.plans.shared_sql import HOLDOUT_CTE, VALID_RECORDS_CTE, VOTE_FIELDS_CTES

_COLUMNS = ("party", *VOTES)

_NUMBERED_FIELDS = f"""WITH {VOTE_FIELDS_CTES}
    SELECT row_number() OVER (ORDER BY line_no) AS row_id,
           {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(_COLUMNS, 1))}"""

ACCEPTED_VOTE_LINES = f"{_NUMBERED_FIELDS} FROM accepted"
RAW_VOTE_ROWS = f"{_NUMBERED_FIELDS} FROM checked WHERE len(fields) = 17"

FAULTY_VOTE_LINES = f"""WITH {VOTE_FIELDS_CTES}
    SELECT line_no, len(fields)::INT AS n_fields,
           CASE WHEN n_fields <> 17 THEN 'field_count' WHEN first_bad = 1 THEN 'party' ELSE 'vote' END AS fault,
           CASE WHEN n_fields = 17 THEN first_bad END AS field_no, fields[field_no] AS bad_value
    FROM checked ANTI JOIN accepted USING (line_no)"""

VOTE_FEATURES = f"""
    SELECT row_id, party, {", ".join(f"({v} = 'y')::INT AS {v}_yes, ({v} = 'n')::INT AS {v}_no" for v in VOTES)}
    FROM vote_records"""

VOTE_FEATURE_ARRAYS = f"""WITH {VALID_RECORDS_CTE}
    SELECT row_id, party, [{", ".join(f"({v} = 'y')::INT, ({v} = 'n')::INT" for v in VOTES)}] AS features FROM usable"""

_CODES = (
    f"CASE WHEN {name} IS NOT NULL THEN dense_rank() OVER (ORDER BY {name} NULLS LAST)::INT END AS {name}_code"
    for name in _COLUMNS
)

VOTE_FACTOR_CODES = f"SELECT row_id, {', '.join(_CODES)} FROM vote_records"

VOTE_PARTY_CROSS_TABLES = f"""WITH {VALID_RECORDS_CTE},
    cast_votes AS (UNPIVOT usable ON {", ".join(VOTES)} INTO NAME vote_name VALUE vote_level),
    cells AS (
        SELECT vote_name, vote_level, party, count(row_id) AS n
        FROM (SELECT * FROM unnest({list(VOTES)}) a(vote_name), unnest(['y', 'n', '?']) b(vote_level),
                            unnest(['democrat', 'republican']) c(party))
        LEFT JOIN cast_votes USING (vote_name, vote_level, party) GROUP BY ALL),
    margins AS (
        SELECT *, nullif(sum(n) OVER (PARTITION BY vote_name, party), 0) AS of_party,
               nullif(sum(n) OVER (PARTITION BY vote_name, vote_level), 0) AS of_level,
               of_party * of_level / sum(n) OVER (PARTITION BY vote_name) AS e
        FROM cells)
    SELECT vote_name, vote_level, party, n, n / of_party AS party_share, n / of_level AS level_share,
           (n - e) * (n - e) / e AS chi_square
    FROM margins"""

HOLDOUT_SPLIT = f"WITH {VALID_RECORDS_CTE}, {HOLDOUT_CTE} SELECT row_id, party, row_no, is_test FROM holdout"
