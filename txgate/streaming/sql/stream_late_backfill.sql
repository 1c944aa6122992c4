SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS transaction_count,
       sum(amount)::BIGINT AS total_amount,
       count(*) FILTER (fate = 'late') AS recovered_count,
       (sum(count(*)) OVER (ORDER BY window_start))::BIGINT AS running_total
FROM accepted_input
JOIN (SELECT partition_id, log_offset, fate FROM stream) USING (partition_id, log_offset)
GROUP BY window_start
