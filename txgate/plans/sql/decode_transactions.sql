SELECT partition_id, log_offset, ingest_time, user_id, amount, raw_timestamp, source, event_time
FROM input
