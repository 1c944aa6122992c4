SELECT destination, user_id, amount, raw_timestamp, source, error_reason
FROM streamed
WHERE scenario = 'delivery lost' AND fate = 'first'
