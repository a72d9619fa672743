-- The boolean at a path of the record, else null.
CASE WHEN json_type(record, '$.$1') = 'BOOLEAN' THEN (record ->> '$.$1') = 'true' END
