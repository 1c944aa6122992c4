SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS transaction_count,
       sum(amount)::BIGINT AS total_amount,
       (sum(count(*)) OVER (ORDER BY window_start))::BIGINT AS running_total
FROM accepted_input
GROUP BY window_start
