SELECT partition_id, log_offset, user_id, amount, raw_timestamp, source,
       concat_ws(' | ', error_reason, CASE WHEN fate = 'repeat' THEN 'DUPLICATE_EVENT' END)
           AS error_reason
FROM stream
WHERE fate = 'repeat' OR (fate = 'first' AND NOT is_valid)
