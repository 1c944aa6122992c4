WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY arrival) AS n FROM input WHERE event_time IS NOT NULL
),
led AS (
    SELECT *, max({'time': event_time, 'earliness': -n}) OVER (
                  ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS leader
    FROM numbered
)
SELECT l.partition_id, l.log_offset, l.user_id, l.event_time, l.ingest_time, count(*) AS victims,
       coalesce(sum(v.amount) FILTER (v.is_valid), 0)::BIGINT AS lost_amount,
       max(v.ingest_time) AS last_victim_time
FROM led v JOIN numbered l ON l.n = -v.leader.earliness
WHERE v.lag_us <= 180000000 AND v.event_time <= l.event_time - INTERVAL 180 SECOND
GROUP BY ALL
