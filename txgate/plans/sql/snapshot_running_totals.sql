SELECT run_id, batch_id, make_timestamp(epoch_us(emitted_at)) AS "timestamp",
       (sum(transaction_count) OVER (PARTITION BY run_id, batch_id ORDER BY s.window_start))::BIGINT
           AS running_total,
       make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(window_end)) AS window_end,
       transaction_count, total_amount
FROM (SELECT DISTINCT * FROM window_snapshots) s
