-- Remove repeated installments from the dues table; list the survivors and their copies.
SELECT survivor AS dues_id, survivor_deal AS main_id, count(*) - 1 AS removed,
       count(*) FILTER (u.main_id IS DISTINCT FROM survivor_deal) AS removed_other_deal
FROM ${with_survivor: stored_dues} u
GROUP BY survivor, survivor_deal
