-- The funnel history after the raw step logs have streamed into it.
SELECT * FROM ${step_log_append}
