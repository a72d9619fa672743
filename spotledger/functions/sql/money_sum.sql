-- The exact sum of an amount, nulls as 0.
CAST(coalesce(sum($1), 0) AS DECIMAL(28, 2))
