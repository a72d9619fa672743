-- Delete the older installments of overpaid deals from the dues table, and list them.
SELECT dues_id, main_id, netvalue, registerdate FROM ${outdated_among: stored_dues}
