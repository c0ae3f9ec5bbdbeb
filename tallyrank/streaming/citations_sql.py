"""DuckDB batch queries that reproduce the final output of the jobs in `tallyrank.streaming.citations`."""

from tallyrank.plans.shared_sql import (
    IN_DEGREE_FRACTIONS,
    graph_ctes,
    parsed_records_cte,
)

_RECORDS = (
    f"WITH {parsed_records_cte('records', '(SELECT DISTINCT * FROM bib_updates)')}"
)
_NOTICES = "WITH links AS (SELECT DISTINCT * FROM citation_links WHERE citing_id <> '' AND cited_id <> '')"

DELIVERED_LINKS = f"""{_RECORDS}
    SELECT update_id, paper_id AS citing_id, unnest(refs) AS cited_id
    FROM records WHERE paper_id IS NOT NULL AND NOT withdrawn"""

PAPER_VERSIONS = f"""{_RECORDS}
    SELECT paper_id, update_id, withdrawn, title, len(refs)::INT AS n_references,
           count(DISTINCT update_id) OVER (PARTITION BY paper_id) AS n_updates
    FROM records WHERE paper_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY issued_at DESC, update_id DESC, record_no DESC) = 1"""

IN_DEGREE_DISTRIBUTION = f"{_NOTICES}, {graph_ctes()} {IN_DEGREE_FRACTIONS}"

DAILY_TOP_CITED = f"""{_NOTICES}
    SELECT report_day, row_number() OVER (PARTITION BY report_day ORDER BY n_citations DESC, cited_id)::INT AS place,
           cited_id, n_citations
    FROM (SELECT reported_at::DATE AS report_day, cited_id, count(*) AS n_citations
          FROM links WHERE reported_at IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""
