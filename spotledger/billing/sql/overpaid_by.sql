-- The won deals that some dues exceed by 1 or more.
SELECT d.main_id, d.netvalue AS deal_netvalue, ${money_sum: u.netvalue} AS dues_netvalue,
       CAST(sum(u.netvalue) - d.netvalue AS DECIMAL(28, 2)) AS excess, count(*) AS dues_count
FROM stored_deals d JOIN $1 u ON u.main_id = d.main_id
WHERE iswon AND d.netvalue <> 0
GROUP BY d.main_id, d.netvalue
HAVING sum(u.netvalue) - d.netvalue >= 1
