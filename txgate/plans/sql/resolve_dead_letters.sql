WITH cases AS (
    SELECT user_id, raw_timestamp, count(*) AS dead_letters, min(ingest_time) AS rejected_at
    FROM dead_letters
    WHERE user_id <> '' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, if(count(r.ingest_time) > 0, 'resolved', 'open') AS status,
       min(r.ingest_time) AS resolved_at, first(r.amount ORDER BY r.arrival) AS resolved_amount
FROM cases c
LEFT JOIN (SELECT * FROM input WHERE is_valid) r
    ON r.user_id = c.user_id AND r.raw_timestamp = c.raw_timestamp
   AND r.ingest_time >= c.rejected_at
GROUP BY ALL
