WITH delivered AS (
    SELECT date_trunc('minute', event_time) AS window_start, count(*) AS n,
           sum(amount)::BIGINT AS amount
    FROM ledger
    GROUP BY ALL
)
SELECT window_start,
       coalesce(transaction_count, 0) AS reported_count, coalesce(total_amount, 0) AS reported_amount,
       coalesce(n, 0) AS delivered_count, coalesce(amount, 0) AS delivered_amount,
       CASE WHEN n IS NULL THEN 'report_only'
            WHEN transaction_count IS NULL THEN 'topic_only'
            WHEN n = transaction_count AND amount = total_amount THEN 'match'
            ELSE 'mismatch' END AS status
FROM reported FULL JOIN delivered USING (window_start)
