WITH judged AS (
    SELECT rule_set_id, user_id, is_valid,
           nullif(concat_ws(' | ',
               CASE WHEN list_contains(validation_errors, 'MISSING_MANDATORY_FIELD')
                         OR (source_required AND coalesce(source, '') = '')
                    THEN 'MISSING_MANDATORY_FIELD' END,
               CASE WHEN event_time IS NULL THEN 'INVALID_TIMESTAMP_FORMAT' END,
               CASE WHEN amount < min_amount OR amount > max_amount THEN 'AMOUNT_OUT_OF_RANGE' END,
               CASE WHEN NOT list_contains(allowed_sources, source) THEN 'INVALID_SOURCE' END,
               CASE WHEN raw_timestamp IS NOT NULL AND event_time IS NULL
                    THEN 'LATE_EVENT_EXPIRED' END), '') AS set_reason
    FROM rule_sets LEFT JOIN archive ON true
)
SELECT rule_set_id, count(is_valid) AS records,
       count(*) FILTER (set_reason IS NULL) AS valid_rows,
       count(*) FILTER (set_reason IS NULL AND NOT is_valid) AS newly_valid,
       count(*) FILTER (set_reason IS NOT NULL AND is_valid) AS newly_rejected,
       count(DISTINCT user_id) FILTER ((set_reason IS NULL) <> is_valid) AS users_affected
FROM judged
GROUP BY rule_set_id
