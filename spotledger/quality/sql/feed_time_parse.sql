-- The deals' mixed time spellings as UTC timestamps and dates; bad ones are only counted.
SELECT record_id, registered AS registerdate, edited_at AS lastupdatedate,
       registered::DATE AS criacao_data, edited_at::DATE AS atualizacao_data,
       list_count([nullif(f.registerdate, ''), nullif(f.lastupdatedate, '')])
           - list_count([registered, edited_at]) AS unreadable
FROM (SELECT *, ${utc_time: registerdate} AS registered FROM ${dated_feed: deal_feed}) f
