SELECT partition_id, log_offset, user_id, event_time, amount,
       count(*) OVER everyone AS running_count,
       (sum(amount) OVER everyone)::BIGINT AS running_amount,
       count(*) OVER same_user AS user_running_count,
       (sum(amount) OVER same_user)::BIGINT AS user_running_amount
FROM accepted_history
WINDOW everyone AS (ORDER BY event_time, partition_id, log_offset),
       same_user AS (PARTITION BY user_id ORDER BY event_time, partition_id, log_offset)
