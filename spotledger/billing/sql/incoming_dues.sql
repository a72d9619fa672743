-- The newest delivery of each installment.
SELECT due.id AS dues_id, f.id AS main_id,
       coalesce(due.value, 0) AS value, coalesce(due.netvalue, 0) AS netvalue,
       due.userid AS user_id, due.companyid AS company_id,
       ${current_channel: due.channel.id} AS channel_id,
       IF(due.displaylocation.id = 15661, 14265, due.displaylocation.id) AS displaylocation_id,
       CAST(${utc_time: due.duedate} AS DATE) AS duedate,
       CAST(${utc_time: due.paymentdate} AS DATE) AS paymentdate,
       ${utc_time: due.registerdate} AS registerdate,
       ${utc_time: due.lastupdatedate} AS lastupdatedate
FROM (SELECT *, unnest(dues) AS due, generate_subscripts(dues, 1) AS place
      FROM ${dated_feed: deal_feed}) f
WHERE due.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY due.id ORDER BY edited_at DESC NULLS LAST, record_id, place) = 1
