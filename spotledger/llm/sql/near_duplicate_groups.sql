-- Every two documents that share a shingle are compared, and links are followed to their end.
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(${ascii_lower: coalesce(text, '')}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda first: array_to_string(words[first:first + 2], ' ')
    )) AS shingle
    FROM texts
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one_id, other_id
    FROM shared
    JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other_id FROM reachable JOIN links ON one_id = reached
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
