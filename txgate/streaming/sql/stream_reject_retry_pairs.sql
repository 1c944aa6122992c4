SELECT r.partition_id, r.log_offset, r.user_id, r.error_reason, r.ingest_time AS rejected_at,
       min(v.ingest_time) AS retry_at, first(v.amount ORDER BY v.arrival) AS retry_amount
FROM input r
LEFT JOIN (SELECT * FROM input WHERE is_valid) v
    ON v.user_id = r.user_id
   AND v.ingest_time > r.ingest_time
   AND v.ingest_time <= r.ingest_time + INTERVAL 180 SECOND
WHERE NOT r.is_valid AND r.user_id <> ''
GROUP BY ALL
