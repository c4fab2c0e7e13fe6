-- Each document's class under links of Jaccard similarity 0.8 on five-word shingles.
WITH RECURSIVE words AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            generate_series(1, greatest(len(words) - 4, 1)),
            lambda first: array_to_string(words[first:first + 4], ' ')
        )) AS shingle
    FROM words
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
