-- Some dues, each with the id and the deal of the one that survives among its duplicates.
SELECT *, first(dues_id) OVER payment AS survivor, first(main_id) OVER payment AS survivor_deal
FROM $1
WINDOW payment AS (PARTITION BY channel_id, value, duedate, netvalue, paymentdate
                   ORDER BY registerdate DESC NULLS FIRST, dues_id)
