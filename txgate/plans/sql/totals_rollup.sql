SELECT CASE WHEN grouping(hour) = 0 THEN 'hour' WHEN grouping(day) = 0 THEN 'day' ELSE 'all' END
           AS grain,
       coalesce(hour, day) AS period_start, coalesce(source_label, 'all') AS source,
       count(*) AS transaction_count, sum(amount)::BIGINT AS total_amount,
       max(amount) AS max_amount, count(DISTINCT user_id) AS user_count
FROM (
    SELECT *, date_trunc('hour', event_time) AS hour, event_time::DATE::TIMESTAMP AS day
    FROM accepted_history
)
GROUP BY GROUPING SETS ((hour), (day), ()), ROLLUP (source_label)
HAVING count(*) > 0
