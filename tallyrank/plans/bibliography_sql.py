"""Independent DuckDB SQL reference queries for the jobs in `tallyrank.plans.bibliography`."""

from tallyrank.plans.shared_sql import (
    IN_DEGREE_FRACTIONS,
    graph_ctes,
    citation_links_cte,
    parsed_records_cte,
    row_number_sql,
    rank_ctes,
)

_DUMP = f"WITH {parsed_records_cte('papers', 'bib_dump')}, {citation_links_cte('links', 'papers')}"

DUMP_RECORDS = f"{_DUMP} SELECT record FROM papers"
CITATION_LINKS = f"{_DUMP} SELECT * FROM links"
CITING_PAPERS = f"{_DUMP} SELECT entry_no, record_no, paper_id, refs FROM papers WHERE len(refs) > 0"
IN_DEGREE_DISTRIBUTION = f"{_DUMP}, {graph_ctes()} {IN_DEGREE_FRACTIONS}"

LINKS_BY_ENTRY = f"""{_DUMP}
    SELECT entry_no, paper_id AS citing_id, unnest(refs) AS cited_id FROM papers WHERE paper_id IS NOT NULL"""

TOP_PAPERS = f"""{_DUMP}, {graph_ctes()}, {rank_ctes()},
    top AS (SELECT *, {row_number_sql("page_rank")} AS place FROM ranks10 QUALIFY place <= 10)
    SELECT place, paper_id, title, in_degree, page_rank
    FROM top JOIN papers USING (paper_id) JOIN links_degrees USING (paper_id)"""

PAPER_TABLE = f"""{_DUMP}
    SELECT entry_no, record_no, paper_id, title, coalesce(array_to_string(refs, ','), '') AS paper_references,
           len(refs)::INT AS n_references
    FROM papers"""

DUMP_QUALITY = f"""{_DUMP}
    SELECT (SELECT count(*) FROM bib_dump) AS n_entries,
           (SELECT count(*) FROM bib_dump) - count(DISTINCT entry_no) AS n_empty_entries,
           count(*) AS n_records,
           count(*) FILTER (paper_id IS NULL) AS n_without_id,
           count(*) FILTER (title = '') AS n_empty_titles,
           count(*) FILTER (record LIKE '%#index%#index%') AS n_several_ids,
           count(DISTINCT paper_id) AS n_distinct_ids,
           (SELECT count(*) FROM links) AS n_links,
           coalesce(sum(len(refs)) FILTER (paper_id IS NULL), 0)::BIGINT AS n_lost_references,
           coalesce(sum(len(string_split(record, '#%')) - 1 - len(refs)), 0)::BIGINT AS n_empty_references
    FROM papers"""

DUPLICATE_PAPER_IDS = f"""{_DUMP}
    SELECT paper_id, count(*) AS n_records, count(DISTINCT title) AS n_titles,
           count(DISTINCT refs) AS n_reference_lists,
           sum(len(refs))::BIGINT AS n_links, min(entry_no) AS first_entry_no
    FROM papers WHERE paper_id IS NOT NULL GROUP BY paper_id HAVING count(*) > 1"""

UNRESOLVED_REFERENCES = f"""{_DUMP}
    SELECT cited_id, count(*) AS in_degree, count(DISTINCT citing_id) AS n_citing_papers
    FROM links ANTI JOIN papers ON cited_id = paper_id GROUP BY cited_id"""

AUTHOR_VENUE_INFLUENCE = rf"""{_DUMP}, {graph_ctes()}, {rank_ctes()},
    tagged AS (
        SELECT paper_id, 'author' AS kind, unnest(string_split(split_part(split_part(record, '#@', 2), '#', 1), ','))
        FROM papers UNION ALL SELECT paper_id, 'venue', split_part(split_part(record, '#c', 2), '#', 1) FROM papers),
    credited AS (
        SELECT DISTINCT paper_id, kind, regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
        FROM tagged t(paper_id, kind, raw) WHERE paper_id IS NOT NULL AND name <> ''),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY kind, name ORDER BY in_degree DESC NULLS LAST) AS place
        FROM credited LEFT JOIN links_degrees USING (paper_id) LEFT JOIN ranks10 USING (paper_id))
    SELECT kind, name, count(*) AS n_papers, coalesce(sum(in_degree), 0)::BIGINT AS n_citations,
           count(*) FILTER (in_degree >= place) AS h_index, coalesce(sum(page_rank), 0) AS total_rank
    FROM placed GROUP BY kind, name"""
