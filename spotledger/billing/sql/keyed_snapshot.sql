-- Those stored installments that the delivery mentions, as they are stored.
SELECT * FROM stored_dues
WHERE dues_id IN (SELECT due.id FROM (SELECT unnest(dues) AS due FROM deal_feed))
