"""Independent DuckDB reference queries for `tallyrank.plans.influence`."""

from tallyrank.plans.shared_sql import LINKS_CTE, graph_ctes, row_number_sql, rank_ctes

_GRAPH = f"WITH {LINKS_CTE}, {graph_ctes()}"
_RANKS = f"{_GRAPH}, {rank_ctes()}"
_STEPS = f"steps AS ({' UNION ALL '.join(f'SELECT {step} AS step_no, * FROM ranks{step}' for step in range(11))})"
_CONTRIBUTIONS_CTE = """flows AS (
    SELECT cited_id AS paper_id, citing_id, sum(weight * page_rank) AS contribution
    FROM links_weights JOIN ranks9 ON citing_id = ranks9.paper_id GROUP BY cited_id, citing_id)"""

INITIAL_RANKS = f"{_RANKS} SELECT * FROM ranks0"
FIRST_STEP_RANKS = f"{_RANKS} SELECT * FROM ranks1"
WEIGHTED_PAGERANK = f"{_RANKS} SELECT * FROM ranks10"
TOP_RANKED_PAPERS = f"{_RANKS} SELECT {row_number_sql('page_rank')} AS place, * FROM ranks10 QUALIFY place <= 10"
RANK_CONTRIBUTIONS = f"{_RANKS}, {_CONTRIBUTIONS_CTE} SELECT * FROM flows"

RANK_STEP_TOTALS = f"""{_RANKS}, {_STEPS}
    SELECT step_no::INT AS step_no, count(paper_id) AS n_ranked, coalesce(sum(page_rank), 0) AS total_rank,
           coalesce(max(page_rank), 0) AS max_rank
    FROM range(11) every(step_no) LEFT JOIN steps USING (step_no) GROUP BY 1"""

RANK_DROPOUTS = f"""{_RANKS}, {_STEPS}
    SELECT paper_id, last_step, CASE WHEN last_step = 10 THEN 'ranked' WHEN out_degree = 0 THEN 'cites_nothing'
                                     WHEN in_degree = 0 THEN 'uncited' ELSE 'dropped' END AS outcome
    FROM links_degrees LEFT JOIN (SELECT paper_id, max(step_no) AS last_step FROM steps GROUP BY 1) USING (paper_id)"""

TOP_PAPER_CONTRIBUTORS = f"""{_RANKS}, {_CONTRIBUTIONS_CTE},
    top AS (SELECT paper_id, {row_number_sql("page_rank")} AS place FROM ranks10 QUALIFY place <= 10)
    SELECT place, paper_id, {row_number_sql("contribution", "citing_id", "PARTITION BY paper_id")} AS citing_place,
           citing_id, contribution
    FROM top JOIN flows USING (paper_id) QUALIFY citing_place <= 5"""

RANK_VERSUS_CITATIONS = f"""{_RANKS},
    placed AS (SELECT *, {row_number_sql("page_rank")} AS by_rank,
                      row_number() OVER (ORDER BY in_degree DESC, paper_id)::INT AS by_count
               FROM links_degrees LEFT JOIN ranks10 USING (paper_id))
    SELECT paper_id, page_rank, in_degree,
           CASE WHEN by_rank <= 100 AND page_rank IS NOT NULL THEN by_rank END AS rank_place,
           CASE WHEN by_count <= 100 AND in_degree > 0 THEN by_count END AS citation_place
    FROM placed WHERE coalesce(rank_place, citation_place) IS NOT NULL"""

_PLAIN_STEPS = ",\n".join(f"""plain{step + 1} AS MATERIALIZED (
        SELECT paper_id, out_degree, n,
               0.15 / n + 0.85 * ((SELECT coalesce(sum(page_rank), 0) FROM plain{step} WHERE out_degree = 0) / n
                                  + coalesce(received, 0)) AS page_rank
        FROM plain{step} LEFT JOIN (SELECT cited_id, sum(page_rank / out_degree) AS received
                                    FROM links JOIN plain{step} ON citing_id = paper_id GROUP BY 1)
             ON cited_id = paper_id)""" for step in range(10))

PLAIN_PAGERANK = f"""{_GRAPH},
    plain0 AS (SELECT paper_id, out_degree, (count(*) OVER ())::DOUBLE AS n, 1 / n AS page_rank FROM links_degrees),
    {_PLAIN_STEPS}
    SELECT paper_id, page_rank FROM plain10"""

_PERCENTS = (50, 70, 85, 95)

DAMPING_SWEEP = f"""{_GRAPH}, {", ".join(rank_ctes(f"d{percent}_", damping=percent / 100) for percent in _PERCENTS)}
    SELECT damping_pct, {row_number_sql("page_rank", within="PARTITION BY damping_pct")} AS place, paper_id, page_rank
    FROM ({" UNION ALL ".join(f"SELECT {percent} AS damping_pct, * FROM d{percent}_10" for percent in _PERCENTS)})
    QUALIFY place <= 10"""

CLEANED_GRAPH_TOP_PAPERS = f"""{_RANKS},
    clean AS (SELECT DISTINCT citing_id, cited_id FROM links WHERE citing_id <> cited_id),
    {graph_ctes("clean")}, {rank_ctes("clean_ranks", "clean")}
    SELECT {row_number_sql("c.page_rank")} AS place, paper_id, c.page_rank AS clean_rank, r.page_rank AS raw_rank
    FROM clean_ranks10 c LEFT JOIN ranks10 r USING (paper_id) QUALIFY place <= 100"""

_QUARTER_STEPS = ",\n".join(f"""ranks{step + 1} AS MATERIALIZED (
        SELECT w.quarter_start, cited_id AS paper_id, 0.15 / n + 0.85 * sum(weight * r.page_rank) AS page_rank
        FROM weights w JOIN ranks{step} r ON citing_id = r.paper_id AND w.quarter_start = r.quarter_start
        GROUP BY w.quarter_start, cited_id, n)""" for step in range(10))

QUARTERLY_TOP_PAPERS = f"""WITH {LINKS_CTE},
    snapshots AS MATERIALIZED (
        SELECT * FROM links JOIN (SELECT DISTINCT date_trunc('quarter', reported_at)::DATE AS quarter_start FROM links)
                 ON reported_at < quarter_start + INTERVAL 3 MONTH),
    sizes AS (SELECT quarter_start, count(DISTINCT id)::DOUBLE AS n
              FROM (SELECT quarter_start, unnest([citing_id, cited_id]) AS id FROM snapshots) GROUP BY 1),
    weights AS MATERIALIZED (
        SELECT quarter_start, citing_id, cited_id, n, i / sum(i) OVER source * (o / sum(o) OVER source) AS weight
        FROM snapshots JOIN sizes USING (quarter_start)
        JOIN (SELECT quarter_start, cited_id, count(*) AS i FROM snapshots GROUP BY 1, 2)
             USING (quarter_start, cited_id)
        JOIN (SELECT quarter_start, citing_id AS cited_id, count(*) AS o FROM snapshots GROUP BY 1, 2)
             USING (quarter_start, cited_id)
        WINDOW source AS (PARTITION BY quarter_start, citing_id)),
    ranks0 AS (SELECT DISTINCT quarter_start, citing_id AS paper_id, 1 / n AS page_rank FROM weights),
    {_QUARTER_STEPS}
    SELECT quarter_start, {row_number_sql("page_rank", within="PARTITION BY quarter_start")} AS place, paper_id, page_rank
    FROM ranks10 QUALIFY place <= 10"""
