WITH paused AS (
    SELECT user_id, event_time, amount,
           event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM valid_survivors
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 180 SECOND)
                  OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM paused
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS transaction_count, sum(amount)::BIGINT AS total_amount
FROM numbered
GROUP BY user_id, session_no
