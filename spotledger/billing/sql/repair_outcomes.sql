-- Every due as filled, with what the repair does to it.
WITH filled AS ${filled_dues},
compared AS ${with_survivor: filled},
survivors AS (SELECT * FROM compared WHERE dues_id = survivor)
SELECT * EXCLUDE (survivor, survivor_deal),
       CASE WHEN dues_id IN (SELECT dues_id FROM ${outdated_among: survivors}) THEN 'pruned'
            WHEN dues_id = survivor THEN 'kept'
            WHEN main_id IS NOT DISTINCT FROM survivor_deal THEN 'duplicate'
            ELSE 'duplicate_other_deal' END AS outcome
FROM compared
