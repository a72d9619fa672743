-- The counts of one merge, from the relations "stored", "delivered" and "merged" with the key $1.
SELECT incoming, inserted, changed - inserted AS updated, incoming - changed AS unchanged,
       stored_only, rows_after
FROM (SELECT (SELECT count(*) FROM delivered) AS incoming,
             (SELECT count(*) FROM delivered ANTI JOIN stored USING ($1)) AS inserted,
             (SELECT count(*) FROM (FROM merged EXCEPT FROM stored)) AS changed,
             (SELECT count(*) FROM stored ANTI JOIN delivered USING ($1)) AS stored_only,
             (SELECT count(*) FROM merged) AS rows_after)
