SELECT ingest_date, count(*) AS records,
       count(*) FILTER (copy_no > 1) AS duplicates,
       count(*) FILTER (copy_no = 1 AND is_valid) AS valid_rows,
       count(*) FILTER (copy_no = 1 AND NOT is_valid) AS dlq_rows,
       coalesce(sum(amount) FILTER (copy_no = 1 AND is_valid), 0)::BIGINT AS valid_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, raw_timestamp ORDER BY arrival) AS copy_no
    FROM archive
)
GROUP BY ingest_date
