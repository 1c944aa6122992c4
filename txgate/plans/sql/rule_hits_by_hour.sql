SELECT date_trunc('hour', ingest_time) AS hour_start, error_code, count(*) AS messages,
       count(*) FILTER (error_code IN validation_errors) AS hits,
       count(*) FILTER (error_code = error_reason) AS sole_hits,
       hits / messages AS hit_rate,
       count(DISTINCT nullif(user_id, '')) FILTER (error_code IN validation_errors) AS users_hit
FROM (
    SELECT *, unnest(['MISSING_MANDATORY_FIELD', 'INVALID_TIMESTAMP_FORMAT', 'AMOUNT_OUT_OF_RANGE',
                      'INVALID_SOURCE', 'LATE_EVENT_EXPIRED']) AS error_code
    FROM input
)
GROUP BY hour_start, error_code
