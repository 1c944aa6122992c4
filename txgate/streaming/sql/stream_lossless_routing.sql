SELECT partition_id, log_offset,
       CASE WHEN reason = '' THEN 'valid' ELSE 'dlq' END AS destination,
       nullif(reason, '') AS error_reason,
       CASE WHEN reason <> '' THEN sha256(payload) END AS payload_sha256
FROM (
    SELECT *, concat_ws(' | ', error_reason,
        CASE WHEN amount IS NULL AND json_type(doc, '$.amount') <> 'NULL'
             THEN 'INVALID_AMOUNT_TYPE' END,
        CASE WHEN lag_us > 180000000 THEN 'LATE_ARRIVAL' END,
        CASE WHEN lag_us <= 180000000
                  AND row_number() OVER (PARTITION BY user_id, raw_timestamp ORDER BY arrival) > 1
             THEN 'DUPLICATE_EVENT' END) AS reason
    FROM input
)
