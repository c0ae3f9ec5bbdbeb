"""DuckDB reference queries for the corpus jobs. They join directly on words, with no indexing, hashing or pruning."""

CONTAMINATION_REPORT = r"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)),
runs AS MATERIALIZED (
    SELECT row_no, item_id, is_item, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT row_no, item_id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)),
windows AS (SELECT DISTINCT item_id, run FROM runs WHERE is_item AND (len(run) = 13 OR place = 1)),
beginnings AS (
    SELECT row_no, place, run[:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run) WHERE NOT is_item),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + len(run))) AS place
          FROM beginnings JOIN windows USING (run))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS FIRST) AS row_no, doc_id,
        regexp_extract_all(lower(coalesce(text, '')), '[^\x09-\x0D\x1C-\x1F\x85\pZ]+') AS words
    FROM documents),
runs AS (
    SELECT row_no, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)),
shingles AS MATERIALIZED (
    SELECT row_no, array_to_string(run, ' ') AS shingle, count(*) OVER (PARTITION BY row_no) AS size
    FROM (SELECT * FROM runs WHERE len(run) = 5 UNION SELECT row_no, words || [''] FROM worded WHERE len(words) < 5)),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS partner FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT row_no, row_no AS origin FROM links GROUP BY row_no HAVING min(partner) = row_no
    UNION SELECT partner, origin FROM reached JOIN links USING (row_no))
SELECT own.doc_id, earliest.doc_id AS class_id, n_links
FROM worded own
JOIN (SELECT row_no, count(*) - 1 AS n_links FROM links GROUP BY row_no) USING (row_no)
JOIN (SELECT row_no, min(origin) AS origin FROM reached GROUP BY row_no) USING (row_no)
JOIN worded earliest ON earliest.row_no = origin
"""
