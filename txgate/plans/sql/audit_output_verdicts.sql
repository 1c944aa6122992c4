SELECT topic, partition_id, log_offset,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN topic <> destination THEN 'wrong_topic'
            WHEN (doc -> '$.is_valid')::VARCHAR IS DISTINCT FROM is_valid::VARCHAR THEN 'wrong_flag'
            WHEN stored_reason IS DISTINCT FROM error_reason THEN 'wrong_reason' END AS finding,
       stored_reason, error_reason AS expected_reason
FROM checked
WHERE topic IN ('valid', 'dlq') AND finding IS NOT NULL
