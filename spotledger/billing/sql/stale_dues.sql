-- Stored installments that their deal no longer lists, which an upsert alone never removes.
SELECT dues_id, main_id, netvalue, duedate, record_id
FROM stored_dues
JOIN (SELECT id, record_id, [due.id FOR due IN dues IF due.id IS NOT NULL] AS listed
      FROM ${newest_deal_records}) ON id = main_id
WHERE len(listed) > 0 AND NOT list_contains(listed, dues_id)
