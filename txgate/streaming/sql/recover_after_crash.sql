SELECT *, transaction_count AS written_count, total_amount AS written_amount
FROM stream_report
