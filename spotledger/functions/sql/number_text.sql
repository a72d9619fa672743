-- The text if it spells a number, else null.
CASE WHEN regexp_full_match($1, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN $1 END
