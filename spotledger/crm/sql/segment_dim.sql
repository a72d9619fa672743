-- The table of market segments, as listed in delivered organizations.
SELECT id AS segment_id, nullif(description, '') AS description, isactive, isdeleted
FROM ${newest_in_organizations: segments}
