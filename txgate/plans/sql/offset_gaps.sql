SELECT partition_id,
       lag(log_offset) OVER log + 1 AS first_missing,
       log_offset - 1 AS last_missing,
       log_offset - lag(log_offset) OVER log - 1 AS missing_count,
       lag(ingest_time) OVER log AS time_before,
       ingest_time AS time_after
FROM input
WINDOW log AS (PARTITION BY partition_id ORDER BY log_offset)
QUALIFY missing_count > 0
