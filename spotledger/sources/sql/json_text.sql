-- The non-empty string at a path of the record, else null.
CASE WHEN json_type(record, '$.$1') = 'VARCHAR' THEN nullif(record ->> '$.$1', '') END
