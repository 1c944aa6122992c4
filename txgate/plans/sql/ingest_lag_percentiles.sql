SELECT ingest_date, source_label AS source, n AS transactions,
       lags[(n * 50 + 99) // 100] AS p50_ms,
       lags[(n * 95 + 99) // 100] AS p95_ms,
       lags[(n * 99 + 99) // 100] AS p99_ms,
       lags[n] AS max_ms, over_delay, ahead_of_clock
FROM (
    SELECT ingest_date, source_label, count(*) AS n, list(lag_ms ORDER BY lag_ms) AS lags,
           count(*) FILTER (lag_ms > 180000) AS over_delay,
           count(*) FILTER (lag_ms < 0) AS ahead_of_clock
    FROM (SELECT *, (lag_us - if(lag_us < 0, 999, 0)) // 1000 AS lag_ms FROM accepted_history)
    GROUP BY ALL
)
