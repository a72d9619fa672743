-- The ids of all deals that are stored or delivered.
SELECT main_id FROM stored_deals UNION SELECT id FROM deal_feed WHERE id IS NOT NULL
