SELECT user_id, raw_timestamp, count(*) AS copies, count(DISTINCT (amount, source)) AS variants,
       first(amount ORDER BY arrival) AS first_amount,
       last(amount ORDER BY arrival) AS last_amount,
       CASE WHEN NOT bool_or(is_valid) THEN 'all_invalid'
            WHEN NOT first(is_valid ORDER BY arrival) THEN 'suppressed_correction'
            WHEN count(DISTINCT (amount, source)) FILTER (is_valid) > 1 THEN 'distinct_valid'
            ELSE 'invalid_resend' END AS conflict
FROM archive
WHERE user_id <> '' AND event_time IS NOT NULL
GROUP BY user_id, raw_timestamp
HAVING variants > 1
