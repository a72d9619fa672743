-- Per id, the newest occurrence among the structs of a list expression over the deal feed.
SELECT entry.*
FROM (SELECT *, unnest($1) AS entry, generate_subscripts($1, 1) AS place
      FROM ${dated_feed: deal_feed})
WHERE entry.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entry.id ORDER BY edited_at DESC NULLS LAST, record_id, place) = 1
