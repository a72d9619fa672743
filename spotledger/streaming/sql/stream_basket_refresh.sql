-- The basket after the delivered installments have streamed into it, without a rebuild.
WITH merged_dues AS ${dues_sync}
SELECT * FROM (WITH stored_dues AS (FROM merged_dues) SELECT * FROM ${basket_rebuild})
