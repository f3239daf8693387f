-- DuckDB: the components at a Jaccard similarity of 0.85, from all pairs that share a shingle.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text,
        lead(word, 3) OVER in_text, lead(word, 4) OVER in_text) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word
          FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
    JOIN sizes AS x ON x.doc_id = one JOIN sizes AS y ON y.doc_id = other
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
