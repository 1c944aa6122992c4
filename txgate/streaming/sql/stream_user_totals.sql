SELECT user_id, count(*) AS transaction_count, sum(amount)::BIGINT AS total_amount,
       min(event_time) AS first_time, max(event_time) AS last_time,
       last(amount ORDER BY event_time, arrival) AS last_amount,
       last(source ORDER BY event_time, arrival) AS last_source
FROM valid_survivors
GROUP BY user_id
