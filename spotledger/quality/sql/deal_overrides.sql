-- Where the deals table disagrees with the CRM on purpose, by the won and lost rules.
SELECT * FROM (
    SELECT main_id, unnest(['iswon', 'pipelinestep_id', 'sequenceorder']) AS column_name,
           unnest([d.iswon::TEXT, d.pipelinestep.id::TEXT, d.sequenceorder::TEXT]) AS delivered_value,
           unnest([s.iswon::TEXT, s.pipelinestep_id::TEXT, s.sequenceorder::TEXT]) AS synced_value,
           record_id
    FROM ${newest_deal_records} d JOIN ${incoming_deals} s ON main_id = d.id
)
WHERE delivered_value IS DISTINCT FROM synced_value
