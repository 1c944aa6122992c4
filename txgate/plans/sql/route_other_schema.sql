SELECT event_id, if(reason = '', 'valid', 'dlq') AS destination, nullif(reason, '') AS error_reason
FROM (
    SELECT event_id, concat_ws(' | ',
        CASE WHEN user_id IS NULL OR ts IS NULL OR value IS NULL THEN 'MISSING_MANDATORY_FIELD' END,
        CASE WHEN value < 1 OR value > 10000000 OR isnan(value) THEN 'AMOUNT_OUT_OF_RANGE' END,
        CASE WHEN event_type NOT IN ('click', 'view', 'purchase', 'signup')
             THEN 'INVALID_SOURCE' END) AS reason
    FROM events
)
