WITH silences AS (
    SELECT source,
           lag(ingest_time) OVER (PARTITION BY source ORDER BY ingest_time) AS silence_start,
           ingest_time AS silence_end
    FROM input
    WHERE is_valid AND source IS NOT NULL
    QUALIFY silence_end - silence_start > INTERVAL 600 SECOND
)
SELECT s.*, (epoch_us(silence_end) - epoch_us(silence_start)) // 1000000 AS silent_seconds,
       count(ingest_time) AS other_messages
FROM silences s LEFT JOIN input ON ingest_time > silence_start AND ingest_time < silence_end
GROUP BY ALL
