-- The dues with their seller and channel filled in.
WITH candidates AS (
    SELECT u.*, d.responsible_id,
        (SELECT min(l.channel_id) FROM lookups l
         WHERE kind = 'displaylocation' AND l.displaylocation_id = u.displaylocation_id) AS located,
        (SELECT min(l.channel_id) FROM lookups l
         WHERE kind = 'product' AND l.product_id = d.product_id) AS of_deal,
        (SELECT min(t.channel_id)
         FROM (SELECT main_id, channel_id, sum(netvalue) AS total FROM stored_items
               WHERE NOT isgroupingproduct GROUP BY ALL) t
         WHERE t.main_id = u.main_id AND total = u.netvalue) AS matching,
        (SELECT min(l.channel_id)
         FROM stored_items i JOIN lookups l ON kind = 'product' AND l.product_id = i.product_id
         WHERE i.main_id = u.main_id AND NOT isgroupingproduct) AS of_item
    FROM stored_dues u LEFT JOIN stored_deals d ON d.main_id = u.main_id
)
SELECT dues_id, main_id, value, netvalue, coalesce(user_id, responsible_id) AS user_id, company_id,
       coalesce(c.channel_id, located, of_deal, matching, of_item) AS channel_id,
       displaylocation_id, duedate, paymentdate, registerdate, lastupdatedate,
       CASE WHEN c.channel_id IS NOT NULL THEN 'stored' WHEN located IS NOT NULL THEN 'location'
            WHEN of_deal IS NOT NULL THEN 'deal_product' WHEN matching IS NOT NULL THEN 'exact_match'
            WHEN of_item IS NOT NULL THEN 'item_product' END AS channel_source
FROM candidates c
