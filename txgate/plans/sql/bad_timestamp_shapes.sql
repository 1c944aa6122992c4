SELECT regexp_replace(regexp_replace(regexp_replace(
           raw_timestamp, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g') AS shape,
       count(*) AS records, count(DISTINCT nullif(user_id, '')) AS user_count,
       min(raw_timestamp) AS example, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen
FROM archive
WHERE raw_timestamp IS NOT NULL AND event_time IS NULL
GROUP BY shape
