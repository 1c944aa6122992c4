SELECT run_id, batch_id,
       make_timestamp(epoch_us(window_start)) AS window_start,
       make_timestamp(epoch_us(emitted_at)) AS emitted_at,
       if(row_number() OVER history = 1, 'new', 'revised') AS change_type,
       transaction_count, total_amount,
       transaction_count - lag(transaction_count, 1, 0) OVER history AS count_delta,
       total_amount - lag(total_amount, 1, 0) OVER history AS amount_delta
FROM (SELECT DISTINCT * FROM window_snapshots) s
WINDOW history AS (PARTITION BY run_id, s.window_start ORDER BY batch_id)
QUALIFY change_type = 'new' OR count_delta <> 0 OR amount_delta <> 0
