SELECT date_trunc('hour', event_time) AS hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY sum(amount) DESC, user_id))::INT AS place,
       user_id, count(*) AS transaction_count, sum(amount)::BIGINT AS total_amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY hour_start) AS amount_share
FROM accepted_history
GROUP BY hour_start, user_id
QUALIFY place <= 5
