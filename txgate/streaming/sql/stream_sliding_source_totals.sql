SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, source_label AS source,
       count(*) AS transaction_count, sum(amount)::BIGINT AS total_amount,
       max(amount) AS max_amount
FROM (
    SELECT date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start,
           source_label, amount
    FROM valid_survivors
)
GROUP BY ALL
