WITH paused AS (
    SELECT user_id, amount, source_label AS source, event_time,
           event_time - lag(event_time)
               OVER (PARTITION BY user_id, amount, source_label ORDER BY event_time) AS pause
    FROM accepted_history
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 SECOND)
                  OVER (PARTITION BY user_id, amount, source ORDER BY event_time) AS chain_no
    FROM paused
)
SELECT user_id, amount, source, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS transactions, amount * (count(*) - 1) AS excess_amount
FROM numbered
GROUP BY user_id, amount, source, chain_no
HAVING count(*) > 1
