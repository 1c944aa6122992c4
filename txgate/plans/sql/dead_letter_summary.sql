SELECT ingest_date, error_code, count(*) AS messages, count(DISTINCT payload) AS distinct_payloads,
       count(DISTINCT nullif(user_id, '')) AS user_count,
       min(ingest_time) AS first_seen, max(ingest_time) AS last_seen
FROM (
    SELECT *, unnest(list_distinct(string_split(
                  coalesce(nullif(stored_reason, ''), 'UNREADABLE'), ' | '))) AS error_code
    FROM dead_letters
)
GROUP BY ALL
