-- The elements with an id of one of the two item lists, with where they come from.
SELECT edited_at, record_id, place, f.id AS proposal_id, deal.id AS main_id, item.*
FROM (SELECT *, unnest($1) AS item, generate_subscripts($1, 1) AS place
      FROM ${dated_feed: proposal_feed}) f
WHERE item.id IS NOT NULL
