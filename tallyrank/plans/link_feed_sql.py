"""Independent DuckDB reference queries for `tallyrank.plans.link_feed`."""

from tallyrank.plans.shared_sql import (
    IN_DEGREE_FRACTIONS,
    LINKS_CTE,
    graph_ctes,
    parsed_records_cte,
)

_GRAPH = f"WITH {LINKS_CTE}, {graph_ctes()}"
_DIRECTED = f"""{_GRAPH},
    directed AS (SELECT 'in' AS direction, in_degree AS degree FROM links_degrees WHERE in_degree > 0
                 UNION ALL SELECT 'out', out_degree FROM links_degrees WHERE out_degree > 0)"""
_N_PAPERS = "(SELECT count(*) FROM links_degrees)"

GRAPH_SUMMARY = f"""{_GRAPH}
    SELECT (SELECT count(*) FROM citation_links) AS n_rows, count(*) AS n_links,
           count(DISTINCT (citing_id, cited_id)) AS n_distinct_links,
           count(*) FILTER (citing_id = cited_id) AS n_self_links, {_N_PAPERS} AS n_papers,
           count(DISTINCT citing_id) AS n_citing, count(DISTINCT cited_id) AS n_cited,
           (SELECT count(*) FROM links_weights) AS n_kept_links,
           (SELECT coalesce(max(in_degree), 0) FROM links_degrees) AS max_in_degree,
           (SELECT coalesce(max(out_degree), 0) FROM links_degrees) AS max_out_degree
    FROM links"""

GRAPH_VERTICES = f"{_GRAPH} SELECT paper_id FROM links_degrees"
VERTEX_COUNT = f"{_GRAPH} SELECT {_N_PAPERS} AS n_papers"
IN_DEGREES = (
    f"{_GRAPH} SELECT paper_id, in_degree FROM links_degrees WHERE in_degree > 0"
)
OUT_DEGREES = (
    f"{_GRAPH} SELECT paper_id, out_degree FROM links_degrees WHERE out_degree > 0"
)
PAPER_DEGREES = f"{_GRAPH} SELECT * FROM links_degrees"
LINK_WEIGHTS = f"{_GRAPH} SELECT * FROM links_weights"

IN_DEGREE_DISTRIBUTION = f"{_GRAPH} {IN_DEGREE_FRACTIONS}"

KEPT_LINKS = f"""{_GRAPH}
    SELECT citing_id, cited_id, count(*) AS n_links, cited_in, cited_out FROM links_weights GROUP BY ALL"""

TARGET_DEGREE_TOTALS = f"""{_GRAPH}
    SELECT citing_id, out_degree AS n_links, count(*) AS n_kept,
           sum(cited_in)::BIGINT AS sum_in, sum(cited_out)::BIGINT AS sum_out
    FROM links_weights JOIN links_degrees ON citing_id = paper_id GROUP BY ALL"""

WEIGHTED_ADJACENCY = f"""{_GRAPH}
    SELECT citing_id, count(*) AS n_kept, list(cited_id ORDER BY cited_id) AS cited_ids,
           list(weight ORDER BY cited_id) AS weights, sum(weight) AS total_weight
    FROM links_weights GROUP BY citing_id"""

DEGREE_TAIL_DISTRIBUTIONS = f"""{_DIRECTED}
    SELECT direction, degree, count(*) AS n_papers, count(*) / {_N_PAPERS} AS fraction,
           sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / {_N_PAPERS} AS tail_fraction
    FROM directed GROUP BY direction, degree"""

DEGREE_QUANTILES = f"""{_DIRECTED},
    numbered AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY degree) AS i,
                        count(*) OVER (PARTITION BY direction) AS n_papers FROM directed)
    SELECT direction, per_mille, degree, n_papers
    FROM numbered JOIN (VALUES (500), (900), (990), (999)) q(per_mille) ON i = (per_mille * n_papers + 999) // 1000"""

IN_DEGREE_POWER_LAW = f"""{_GRAPH},
    tails AS (
        SELECT cutoff, in_degree::DOUBLE AS x, count(*) OVER tail AS n_tail,
               1 + count(*) OVER tail / sum(ln(in_degree / (cutoff - 0.5::DOUBLE))) OVER tail AS exponent,
               cume_dist() OVER (PARTITION BY cutoff ORDER BY in_degree DESC) AS share
        FROM links_degrees JOIN (VALUES (1), (2), (5), (10), (20), (50), (100)) c(cutoff) ON in_degree >= cutoff
        WINDOW tail AS (PARTITION BY cutoff))
    SELECT cutoff, max(n_tail) AS n_tail, max(exponent) AS exponent,
           max(abs(share - pow((x - 0.5) / (cutoff - 0.5), 1 - tails.exponent))) AS max_gap
    FROM tails GROUP BY cutoff"""

MOST_CITED_PAPERS = f"""{_GRAPH}, {parsed_records_cte("papers", "bib_dump")},
    titles AS (SELECT paper_id, title FROM papers
               QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY entry_no DESC, record_no DESC) = 1)
    SELECT row_number() OVER (ORDER BY in_degree DESC, paper_id)::INT AS place, paper_id, title, in_degree
    FROM links_degrees LEFT JOIN titles USING (paper_id) WHERE in_degree > 0 QUALIFY place <= 100"""

CO_CITED_PAPERS = f"""WITH {LINKS_CTE},
    cites AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY cited_id) AS n_citers
        FROM (SELECT DISTINCT citing_id, cited_id FROM links WHERE citing_id <> cited_id)),
    related AS (
        SELECT a.cited_id AS paper_id, b.cited_id AS related_id, count(*) AS n_shared,
               count(*) / (a.n_citers + b.n_citers - count(*)) AS similarity
        FROM cites a JOIN cites b ON a.citing_id = b.citing_id AND a.cited_id <> b.cited_id
        GROUP BY a.cited_id, b.cited_id, a.n_citers, b.n_citers HAVING n_shared >= 2)
    SELECT paper_id, row_number() OVER (PARTITION BY paper_id ORDER BY similarity DESC, related_id)::INT AS place,
           related_id, n_shared, similarity
    FROM related QUALIFY place <= 10"""
