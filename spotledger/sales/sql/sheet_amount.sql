-- An amount cell as money: 0 if unfilled, null if unreadable.
TRY_CAST(IF($1 IS NULL OR $1 IN ('', '#REF!'), '0', ${number_text: $1}) AS DECIMAL(18, 2))
