-- The activities table after the raw lines of known deals, or of none, are merged into it.
WITH texts AS (
    SELECT *, ${json_text: startDate} AS starts, ${json_text: endDate} AS ends,
           ${json_text: doneDate} AS done, ${json_text: checkin.date} AS checked
    FROM ${parsed_lines} WHERE endpoint = 'activities'
), records AS (
    SELECT line_id, ${json_id: id} AS activity_id, ${json_id: dealId} AS main_id,
           ${json_id: organization.id} AS organization_id, ${json_id: person.id} AS person_id,
           ${json_id: company.id} AS company_id, ${json_id: userOwnerId} AS user_id,
           ${json_id: type.id} AS type_id,
           ${utc_time: starts} AS startdate, ${utc_time: ends} AS enddate,
           ${utc_time: done} AS donedate,
           ${json_flag: isDone} AS isdone, ${json_flag: isAllDay} AS isallday,
           ${json_text: title} AS title, ${json_text: notes} AS notes,
           ${utc_time: checked} AS checkin_date,
           IF(checked IS NULL, NULL, ${json_double: checkin.latitude}) AS checkin_latitude,
           IF(checked IS NULL, NULL, ${json_double: checkin.longitude}) AS checkin_longitude,
           list_count([starts, ends, done, checked]) AS times_given
    FROM texts
)
SELECT activity_id, arg_max(COLUMNS(* EXCLUDE (activity_id, line_id, times_given)), line_id)
FROM records
WHERE activity_id IS NOT NULL
  AND list_count([startdate, enddate, donedate, checkin_date]) = times_given
  AND (main_id IS NULL OR main_id IN ${known_deals})
GROUP BY activity_id
