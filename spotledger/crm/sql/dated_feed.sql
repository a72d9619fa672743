-- The records of a feed, with the time of their edit.
SELECT *, ${utc_time: lastupdatedate} AS edited_at FROM $1
