-- The first day of a date's or timestamp's month.
CAST(date_trunc('month', $1) AS DATE)
