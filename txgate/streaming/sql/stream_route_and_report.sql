SELECT destination, user_id, amount, raw_timestamp, source, error_reason
FROM survivors
