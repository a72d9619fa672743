-- Number text floored to a bigint; null if unreadable or too large.
TRY_CAST(floor(TRY_CAST(${number_text: $1} AS DECIMAL(38, 18))) AS BIGINT)
