-- The seller and channel that each installment gets, and where the channel comes from.
SELECT dues_id, user_id, channel_id, channel_source FROM ${filled_dues}
