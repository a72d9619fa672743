-- The number or number text at a path of the record, as a double.
TRY_CAST(${number_text: (record ->> '$.$1')} AS DOUBLE)
