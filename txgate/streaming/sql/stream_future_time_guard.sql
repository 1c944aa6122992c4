SELECT destination, user_id, amount, raw_timestamp, source, error_reason
FROM streamed
WHERE scenario = 'guarded' AND fate = 'first'
UNION ALL
SELECT 'dlq', user_id, amount, raw_timestamp, source,
       concat_ws(' | ', error_reason, 'FUTURE_TIMESTAMP')
FROM input
WHERE lag_us < -180000000
