WITH in_force AS (
    SELECT *, make_timestamp(epoch_us(effective_from)) AS since
    FROM rule_sets
    WHERE effective_from IS NOT NULL
    QUALIFY rule_set_id = max(rule_set_id) OVER (PARTITION BY effective_from)
),
judged AS (
    SELECT partition_id, log_offset, rule_set_id,
           nullif(concat_ws(' | ',
               CASE WHEN list_contains(validation_errors, 'MISSING_MANDATORY_FIELD')
                         OR (source_required AND coalesce(source, '') = '')
                    THEN 'MISSING_MANDATORY_FIELD' END,
               CASE WHEN event_time IS NULL THEN 'INVALID_TIMESTAMP_FORMAT' END,
               CASE WHEN amount < min_amount OR amount > max_amount THEN 'AMOUNT_OUT_OF_RANGE' END,
               CASE WHEN NOT list_contains(allowed_sources, source) THEN 'INVALID_SOURCE' END,
               CASE WHEN raw_timestamp IS NOT NULL AND event_time IS NULL
                    THEN 'LATE_EVENT_EXPIRED' END), '') AS set_reason,
           if(rule_set_id IS NULL, error_reason, set_reason) AS reason
    FROM archive ASOF LEFT JOIN in_force ON ingest_time >= since
)
SELECT partition_id, log_offset, rule_set_id, reason IS NULL AS is_valid, reason AS error_reason
FROM judged
