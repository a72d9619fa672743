-- The dues table with gaps filled, and duplicates and outdated installments deleted.
SELECT * EXCLUDE (channel_source, outcome) FROM ${repair_outcomes} WHERE outcome = 'kept'
