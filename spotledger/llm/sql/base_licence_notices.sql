WITH
texts AS (
    SELECT doc_id,
        regexp_extract_all(${ascii_lower: coalesce(text, '')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
notices AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER ahead = 'by' THEN 'cc-by'
        WHEN string_agg(word, ' ') OVER ahead = 'general public license' THEN 'gpl'
        WHEN string_agg(word, ' ') OVER ahead = 'all rights reserved' THEN 'reserved'
    END AS label
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN notices USING (doc_id)
GROUP BY doc_id
