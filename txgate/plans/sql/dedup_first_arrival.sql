SELECT partition_id, log_offset, ingest_time, user_id, amount, raw_timestamp, source,
       count(*) OVER (PARTITION BY user_id, raw_timestamp) AS copies
FROM archive
QUALIFY row_number() OVER (PARTITION BY user_id, raw_timestamp ORDER BY arrival) = 1
