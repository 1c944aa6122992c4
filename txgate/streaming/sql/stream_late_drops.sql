SELECT partition_id, log_offset, user_id, amount, event_time, watermark,
       date_diff('second', event_time, watermark) AS seconds_behind, is_valid
FROM stream
WHERE fate = 'late'
