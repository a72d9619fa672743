-- ISO time text as a UTC timestamp; null if unreadable.
CASE WHEN $1 NOT LIKE '0000%' AND regexp_full_match($1,
    '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
THEN TRY_CAST(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
    CASE WHEN regexp_matches($1, '[+-]\d\d:\d\d$')
         THEN IF(($1)[-6] = '-', -1, 1)
              * (TRY_CAST(($1)[-5:-4] AS INT) * 60 + TRY_CAST(($1)[-2:] AS INT))
         ELSE 0 END)
END
