SELECT partition_id, log_offset,
       CASE WHEN is_valid AND copy_no = 1 THEN 'valid' ELSE 'dlq' END AS destination,
       CASE WHEN copy_no = 1 THEN error_reason
            ELSE concat_ws(' | ', error_reason, 'DUPLICATE_EVENT') END AS error_reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, raw_timestamp ORDER BY arrival) AS copy_no
    FROM input
)
