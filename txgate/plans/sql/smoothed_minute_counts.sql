WITH counts AS (
    SELECT source_label AS source, date_trunc('minute', event_time) AS window_start, count(*) AS n
    FROM accepted_history
    GROUP BY ALL
),
series AS (
    SELECT source, window_start, coalesce(n, 0) AS transaction_count,
           row_number() OVER (PARTITION BY source ORDER BY window_start) AS step
    FROM (SELECT *, unnest(['mobile', 'web', 'pos', 'none']) AS source FROM archive_minutes)
    LEFT JOIN counts USING (source, window_start)
),
-- Each count echoes through the minutes after it; after 500 its weight is below 1e-22.
echoes AS (
    SELECT source, step + age AS step, sum(weight * pow(0.9, age)) AS level
    FROM (
        SELECT source, step, transaction_count * if(step = 1, 1, 0.1)::DOUBLE AS weight,
               unnest(range(500)) AS age
        FROM series
        WHERE transaction_count > 0
    )
    GROUP BY ALL
)
SELECT source, window_start, transaction_count, if(level >= 1e-9, level, 0) AS smoothed
FROM series LEFT JOIN echoes USING (source, step)
