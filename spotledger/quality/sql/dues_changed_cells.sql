-- Every cell of a stored installment that the delivery contradicts, and if that is applied.
WITH incoming AS ${incoming_dues}
SELECT dues_id, column_name, was.text AS old_value, now.text AS new_value,
       now.text IS NOT NULL AS applied
FROM ${dues_cells: stored_dues} was JOIN ${dues_cells: incoming} now USING (dues_id, column_name)
WHERE was.text IS DISTINCT FROM now.text
