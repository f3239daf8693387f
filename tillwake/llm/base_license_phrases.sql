-- DuckDB: every place at which the words of a base phrase stand one after the other.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS run,
           CASE WHEN run[:2] = ['cc', 'by'] THEN 'cc-by'
                WHEN run = ['general', 'public', 'license'] THEN 'gpl'
                WHEN run = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts)
LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY ALL
