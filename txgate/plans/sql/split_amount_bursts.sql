SELECT partition_id, log_offset, user_id, event_time, amount,
       count(*) OVER burst AS burst_count, (sum(amount) OVER burst)::BIGINT AS burst_amount
FROM accepted_history
WINDOW burst AS (PARTITION BY user_id ORDER BY event_time
                 RANGE BETWEEN INTERVAL 180 SECOND PRECEDING AND CURRENT ROW)
QUALIFY burst_amount > 10000000
