WITH timed AS (
    SELECT is_valid, amount,
           date_diff('second', event_time, max(event_time) OVER (
               ORDER BY time_bucket(INTERVAL 30 SECOND, ingest_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)) AS behind
    FROM input
    WHERE event_time IS NOT NULL
)
SELECT delay_seconds, count(is_valid) AS timed_messages,
       count(*) FILTER (behind >= delay_seconds) AS late_messages,
       late_messages / nullif(timed_messages, 0) AS late_share,
       coalesce(sum(amount) FILTER (is_valid AND behind >= delay_seconds), 0)::BIGINT
           AS late_valid_amount
FROM (SELECT unnest([0, 60, 180, 300, 600, 3600, 86400])::BIGINT AS delay_seconds)
LEFT JOIN timed ON true
GROUP BY delay_seconds
