"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from tallyrank.functions.votes import VOTES

LINKS_CTE = (
    "links AS (SELECT * FROM citation_links WHERE citing_id <> '' AND cited_id <> '')"
)

IN_DEGREE_FRACTIONS = """
    SELECT in_degree, count(*) AS n_papers, count(*) / (SELECT count(*) FROM links_degrees) AS fraction
    FROM links_degrees WHERE in_degree > 0 GROUP BY in_degree"""

VALID_VOTES = " AND ".join(f"{vote} IN ('y', 'n', '?')" for vote in VOTES)

VALID_RECORDS_CTE = f"""usable AS MATERIALIZED (
    SELECT * FROM vote_records WHERE party IN ('democrat', 'republican') AND {VALID_VOTES})"""

SHEETS_CTE = (
    f"sheets AS MATERIALIZED (SELECT DISTINCT * FROM new_votes WHERE {VALID_VOTES})"
)

HOLDOUT_CTE = """holdout AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY row_id) AS row_no,
           row_number() OVER (ORDER BY row_id) > count(*) OVER () * 335 // 435 AS is_test
    FROM usable)"""

VOTE_FIELDS_CTES = r"""fields AS (
    SELECT line_no, list_transform(string_split(line, ','),
               lambda f: CASE WHEN f LIKE '"%"' THEN substring(f, 2, length(f) - 2) ELSE f END) AS fields
    FROM (SELECT line_no, regexp_replace(line_text, '\r\z', '') AS line FROM vote_lines) WHERE line <> ''),
    checked AS (
    SELECT *, list_position(list_transform(fields,
               lambda f, i: CASE WHEN i = 1 THEN f IN ('democrat', 'republican') ELSE f IN ('y', 'n', '?') END),
               false) AS first_bad
    FROM fields),
    accepted AS (SELECT * FROM checked WHERE len(fields) = 17 AND first_bad IS NULL)"""

SCORES_CTE = "scores AS (SELECT DISTINCT * FROM prediction_log WHERE actual IS NOT NULL AND predicted IS NOT NULL)"

CONFUSION_AGGREGATES = """count(*) FILTER (actual = 'republican' AND predicted = 'republican') AS tp,
              count(*) FILTER (actual <> 'republican' AND predicted = 'republican') AS fp,
              count(*) FILTER (actual = 'republican' AND predicted <> 'republican') AS fn,
              count(*) FILTER (actual <> 'republican' AND predicted <> 'republican') AS tn"""

ACCURACY_AND_KAPPA = """(tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0) AS kappa"""

NEIGHBOR_VOTE = """
    CASE WHEN 2 * count(*) FILTER (vote = 'republican') > count(*) THEN 'republican' ELSE 'democrat' END AS predicted,
    count(*) FILTER (vote = 'democrat') AS n_democrat, count(*) FILTER (vote = 'republican') AS n_republican"""


def parsed_records_cte(name: str, entries: str) -> str:
    """Build CTE ``name``, which parses ``raw_text`` in ``entries`` into records with an ID, title and references."""
    return rf"""{name} AS MATERIALIZED (
        SELECT *, nullif(regexp_extract(record, '#index([a-zA-Z0-9]*)', 1), '') AS paper_id,
               regexp_replace(split_part(record, '#', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
               list_filter(regexp_extract_all(record, '#%([a-zA-Z0-9]*)', 1), lambda id: id <> '') AS refs
        FROM (SELECT * EXCLUDE (pieces), unnest(pieces) AS record, generate_subscripts(pieces, 1)::INT AS record_no
              FROM (SELECT * EXCLUDE (raw_text), list_filter(string_split(raw_text, '#*'), lambda p: p <> '') AS pieces
                    FROM {entries})))"""


def citation_links_cte(name: str, papers: str) -> str:
    """Build CTE ``name`` with one link per reference in ``papers``, skipping papers with a null ID."""
    return f"""{name} AS (
        SELECT paper_id AS citing_id, unnest(refs) AS cited_id FROM {papers} WHERE paper_id IS NOT NULL)"""


def graph_ctes(links: str = "links") -> str:
    """Build the ``<links>_degrees`` and ``<links>_weights`` CTEs from a links table."""
    return f"""
    {links}_degrees AS MATERIALIZED (
        SELECT paper_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
        FROM (SELECT cited_id AS paper_id, count(*) AS n FROM {links} GROUP BY 1) i
        FULL JOIN (SELECT citing_id AS paper_id, count(*) AS n FROM {links} GROUP BY 1) o USING (paper_id)),
    {links}_weights AS MATERIALIZED (
        SELECT citing_id, cited_id, in_degree AS cited_in, out_degree AS cited_out,
               in_degree / sum(in_degree) OVER source * (out_degree / sum(out_degree) OVER source) AS weight
        FROM {links} JOIN {links}_degrees ON cited_id = paper_id
        WHERE out_degree > 0 WINDOW source AS (PARTITION BY citing_id))"""


def rank_ctes(
    prefix: str = "ranks", links: str = "links", damping: float = 0.85
) -> str:
    """Build CTEs ``<prefix>0`` to ``<prefix>10`` with the weighted PageRank at each iteration. Requires `graph_ctes`."""
    n_papers = f"(SELECT count(*)::DOUBLE FROM {links}_degrees)"
    ctes = [
        f"{prefix}0 AS (SELECT DISTINCT citing_id AS paper_id, 1 / {n_papers} AS page_rank FROM {links}_weights)"
    ]
    ctes += [
        f"""{prefix}{step + 1} AS MATERIALIZED (
            SELECT cited_id AS paper_id, (1 - {damping}) / {n_papers} + {damping} * sum(weight * r.page_rank) AS page_rank
            FROM {links}_weights JOIN {prefix}{step} r ON citing_id = r.paper_id GROUP BY cited_id)"""
        for step in range(10)
    ]
    return ",\n".join(ctes)


def row_number_sql(
    order_by: str, tie_breaker: str = "paper_id", within: str = ""
) -> str:
    """Build a ``row_number()`` expression that sorts by ``order_by`` descending, rounded to nine significant digits."""
    return f"row_number() OVER ({within} ORDER BY printf('%.8e', {order_by})::DOUBLE DESC NULLS LAST, {tie_breaker})::INT"


def neighbor_pairs_cte(
    test_table: str, train_table: str, test_id_col: str, join_condition: str = "true"
) -> str:
    """Build the ``pairs`` CTE of test/training row pairs with their distance and distance rank (``nearness``, up to 20)."""
    distance = " + ".join(
        f"CASE WHEN a.{vote} = b.{vote} THEN 0 WHEN a.{vote} = '?' OR b.{vote} = '?' THEN 1 ELSE 2 END"
        for vote in VOTES
    )
    return f"""pairs AS MATERIALIZED (
        SELECT *, rank() OVER (PARTITION BY test_id ORDER BY dist2) AS nearness
        FROM (SELECT a.{test_id_col} AS test_id, b.row_id AS neighbor_id, b.party AS vote, {distance} AS dist2
              FROM {test_table} a JOIN {train_table} b ON {join_condition})
        QUALIFY nearness <= 20)"""
