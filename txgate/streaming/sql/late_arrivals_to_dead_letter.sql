SELECT partition_id, log_offset, user_id, amount, event_time, ingest_time,
       lag_us // 1000000 AS lag_seconds,
       concat_ws(' | ', error_reason, 'LATE_ARRIVAL') AS error_reason
FROM input
WHERE lag_us > 180000000
