WITH counted AS (
    SELECT ingest_date, field_name, value, count(*) AS n
    FROM (
        SELECT ingest_date,
               unnest(['user_id', 'amount', 'raw_timestamp', 'source']) AS field_name,
               unnest([user_id, amount::VARCHAR, raw_timestamp, source]) AS value
        FROM archive
    )
    GROUP BY ALL
)
SELECT ingest_date, field_name, sum(n)::BIGINT AS records,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       coalesce(max(n) FILTER (value = ''), 0) AS empty_count,
       count(value) AS distinct_count,
       max(length(value)) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY ALL
