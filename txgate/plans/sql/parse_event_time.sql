SELECT partition_id, log_offset, raw_timestamp, event_time
FROM archive
