SELECT delivery_start, watermark, count(*) AS messages,
       count(*) FILTER (fate = 'late') AS late_rows,
       count(*) FILTER (fate = 'repeat') AS duplicate_rows,
       count(*) FILTER (fate = 'first' AND NOT is_valid) AS dlq_rows,
       count(*) FILTER (fate = 'first' AND is_valid) AS valid_rows
FROM stream
GROUP BY ALL
