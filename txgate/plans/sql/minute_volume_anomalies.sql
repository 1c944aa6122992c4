WITH series AS (
    SELECT window_start, count(event_time) AS n
    FROM archive_minutes LEFT JOIN accepted_history ON date_trunc('minute', event_time) = window_start
    GROUP BY window_start
),
-- excess and variance are scaled by 60 and 3600, so that the test is exact.
measured AS (
    SELECT *, count(*) OVER hour_before = 60 AS is_warm,
           avg(n) OVER hour_before AS mean,
           60 * n - sum(n) OVER hour_before AS excess,
           60 * sum(n * n) OVER hour_before
               - sum(n) OVER hour_before * sum(n) OVER hour_before AS variance
    FROM series
    WINDOW hour_before AS (ORDER BY window_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT window_start, n AS transaction_count,
       if(is_warm, mean, NULL) AS mean_before,
       if(is_warm, sqrt(variance) / 60, NULL) AS stddev_before,
       CASE WHEN NOT is_warm THEN 'warmup'
            WHEN excess * excess <= 16 * greatest(variance, 3600) THEN 'normal'
            WHEN excess > 0 THEN 'surge' ELSE 'drop' END AS status
FROM measured
