SELECT date_trunc('hour', ingest_time) AS hour_start, partition_id, count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) / avg(count(*)) OVER (PARTITION BY hour_start) AS relative_load
FROM input
GROUP BY hour_start, partition_id
