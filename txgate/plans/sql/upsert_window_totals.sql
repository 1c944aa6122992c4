WITH added AS (
    SELECT date_trunc('minute', event_time) AS window_start, count(*) AS n,
           sum(amount)::BIGINT AS amount
    FROM accepted_input ANTI JOIN valid_topic USING (user_id, raw_timestamp)
    GROUP BY ALL
),
merged AS (
    SELECT window_start,
           coalesce(r.transaction_count, 0) + coalesce(n, 0) AS transaction_count,
           coalesce(r.total_amount, 0) + coalesce(amount, 0) AS total_amount,
           CASE WHEN n IS NULL THEN 'untouched'
                WHEN r.transaction_count IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM reported r FULL JOIN added USING (window_start)
)
SELECT window_start, transaction_count, total_amount,
       (sum(transaction_count) OVER (ORDER BY window_start))::BIGINT AS running_total, merge_action
FROM merged
