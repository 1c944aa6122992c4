SELECT destination, user_id, amount, raw_timestamp, source, error_reason
FROM streamed
WHERE scenario = 'backlog skipped' AND fate = 'first'
