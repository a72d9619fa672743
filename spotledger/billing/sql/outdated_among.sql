-- The dated dues of overpaid deals for which another due is as late, later or undated.
SELECT * FROM $1 u
WHERE main_id IN (SELECT main_id FROM ${overpaid_by: $1})
  AND registerdate IS NOT NULL
  AND EXISTS (SELECT 1 FROM $1 other
              WHERE other.main_id = u.main_id AND other.dues_id <> u.dues_id
                AND (other.registerdate IS NULL OR other.registerdate >= u.registerdate))
