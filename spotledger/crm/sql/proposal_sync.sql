-- The proposals table as successive polls leave it, each updating the fields it carries.
WITH polled AS (
    SELECT fetched_at, id AS proposal_id, deal.id AS main_id, executive.id AS executive_id, version,
           nullif(title, '') AS title, nullif(description, '') AS description,
           nullif(notes, '') AS notes, nullif(rejectionreason, '') AS rejectionreason,
           isactive, isapproved, isrejected, isapprovalrequested,
           tablevalue, negotiatedvalue, netvalue, discountpercentage, averagediscountpercentage,
           ${utc_time: f.registerdate} AS registerdate,
           ${utc_time: f.lastupdatedate} AS lastupdatedate,
           ${utc_time: f.approvaldate} AS approvaldate,
           ${utc_time: f.rejectiondate} AS rejectiondate
    FROM proposal_feed f
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY record_id) = 1
)
SELECT proposal_id, arg_max(COLUMNS(* EXCLUDE (proposal_id, fetched_at)), fetched_at)
FROM polled GROUP BY proposal_id
