WITH windowed AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, ingest_time) AS window_start FROM input),
hits AS (
    SELECT window_start, code, count(*) AS n
    FROM (SELECT window_start, unnest(validation_errors) AS code FROM windowed)
    GROUP BY ALL
),
causes AS (SELECT window_start, first(code ORDER BY n DESC, code) AS top_code FROM hits GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages,
       count(error_reason) AS rejected, rejected / messages AS reject_rate, top_code
FROM windowed JOIN causes USING (window_start)
GROUP BY window_start, top_code
HAVING messages >= 10 AND rejected * 4 > messages
