SELECT d.delivery_start,
       date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS transaction_count,
       sum(amount)::BIGINT AS total_amount,
       (sum(count(*)) OVER (PARTITION BY d.delivery_start ORDER BY window_start))::BIGINT
           AS running_total
FROM (SELECT DISTINCT delivery_start FROM input) d
JOIN valid_survivors s ON s.delivery_start <= d.delivery_start
GROUP BY d.delivery_start, window_start
