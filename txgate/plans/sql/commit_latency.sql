WITH covered AS (
    SELECT DISTINCT query_name, partition_id, next_offset,
           min(epoch_us(committed_at))
               OVER (PARTITION BY query_name, partition_id ORDER BY next_offset DESC) AS done_us
    FROM offset_commits
),
waiting AS (
    SELECT partition_id, log_offset, ingest_time,
           unnest((SELECT list(DISTINCT query_name) FROM offset_commits)) AS query_name
    FROM input
),
waits AS (
    SELECT w.query_name, ingest_time, done_us - epoch_us(ingest_time) AS us,
           (us - if(us < 0, 999, 0)) // 1000 AS ms
    FROM waiting w
    ASOF LEFT JOIN covered c
        ON w.query_name = c.query_name AND w.partition_id = c.partition_id
       AND w.log_offset < c.next_offset
)
SELECT query_name, date_trunc('hour', ingest_time) AS hour_start, count(ms) AS done_messages,
       count(*) - count(ms) AS pending_messages, avg(ms) AS mean_latency_ms,
       max(ms) AS max_latency_ms
FROM waits
GROUP BY ALL
