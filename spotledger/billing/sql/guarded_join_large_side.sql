-- Installments enriched from the deals and items, refusing a join that could multiply them.
SELECT dues_id, main_id,
       (SELECT min(organization_id) FROM stored_deals d
        WHERE deals_joined AND d.main_id IS NOT DISTINCT FROM u.main_id) AS organization_id,
       (SELECT min(proposal_id) FROM stored_items i
        WHERE items_joined AND i.main_id IS NOT DISTINCT FROM u.main_id) AS proposal_id,
       deals_joined, items_joined
FROM (SELECT *,
             NOT EXISTS (SELECT 1 FROM stored_deals GROUP BY main_id HAVING count(*) > 1) AS deals_joined,
             NOT EXISTS (SELECT 1 FROM stored_items GROUP BY main_id HAVING count(*) > 1) AS items_joined
      FROM stored_dues) u
