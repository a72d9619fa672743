-- The successive versions of each delivered deal, which the deals table overwrites.
WITH edits AS (
    SELECT id AS main_id, edited_at,
           struct_pack(pipelinestep_id := pipelinestep.id, responsible_id := responsibleuser.id,
                       negotiatedvalue, iswon, islost) AS state
    FROM ${dated_feed: deal_feed}
    WHERE id IS NOT NULL AND edited_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, edited_at ORDER BY record_id) = 1
), changes AS (
    SELECT * FROM edits
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY main_id ORDER BY edited_at)
)
SELECT main_id, row_number() OVER history AS version_no, edited_at AS valid_from,
       lead(edited_at) OVER history AS valid_to, state.*
FROM changes
WINDOW history AS (PARTITION BY main_id ORDER BY edited_at)
