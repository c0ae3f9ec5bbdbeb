"""Independent DuckDB SQL reference queries for `tallyrank.plans.updates`."""

from tallyrank.plans.shared_sql import (
    graph_ctes,
    citation_links_cte,
    parsed_records_cte,
    row_number_sql,
    rank_ctes,
)

_VERSIONS = f"""WITH {parsed_records_cte("dumped", "bib_dump")}, {parsed_records_cte("delivered", "bib_updates")},
    old_papers AS (SELECT * FROM dumped WHERE paper_id IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY entry_no DESC, record_no DESC) = 1),
    new_papers AS (
        SELECT * FROM (SELECT *, false AS withdrawn FROM old_papers UNION ALL BY NAME SELECT * FROM delivered)
        WHERE paper_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY paper_id
                                   ORDER BY issued_at DESC NULLS LAST, update_id DESC, record_no DESC) = 1
                AND NOT withdrawn),
    {citation_links_cte("before", "old_papers")}, {graph_ctes("before")},
    {citation_links_cte("after", "new_papers")}, {graph_ctes("after")}"""

MERGED_PAPERS = f"""{_VERSIONS}
    SELECT paper_id, title, coalesce(array_to_string(refs, ','), '') AS paper_references, update_id FROM new_papers"""

CHANGED_IN_DEGREES = f"""{_VERSIONS}
    SELECT paper_id, coalesce(b.in_degree, 0) AS old_in_degree, coalesce(a.in_degree, 0) AS new_in_degree
    FROM before_degrees b FULL JOIN after_degrees a USING (paper_id) WHERE old_in_degree <> new_in_degree"""

TOP_PAPERS_AFTER_UPDATES = f"""{_VERSIONS}, {rank_ctes("old_ranks", "before")}, {rank_ctes("new_ranks", "after")},
    old_places AS (SELECT paper_id, page_rank AS old_rank, {row_number_sql("page_rank")} AS earlier FROM old_ranks10),
    top AS (SELECT *, {row_number_sql("page_rank")} AS place FROM new_ranks10 QUALIFY place <= 10)
    SELECT place, paper_id, title, in_degree, page_rank, CASE WHEN earlier <= 10 THEN earlier END AS old_place, old_rank
    FROM top JOIN new_papers USING (paper_id) JOIN after_degrees USING (paper_id)
    LEFT JOIN old_places USING (paper_id)"""
