-- The number or number text at a path of the record, as an id.
${floored_id: (record ->> '$.$1')}
