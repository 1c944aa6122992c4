WITH pairs AS (
    SELECT partition_id, unnest((SELECT list(DISTINCT query_name) FROM offset_commits)) AS query_name
    FROM (SELECT partition_id FROM offset_commits UNION SELECT partition_id FROM txn_messages)
),
cursors AS (
    SELECT query_name, partition_id, arg_max(next_offset, batch_id) AS next_offset
    FROM pairs LEFT JOIN offset_commits USING (query_name, partition_id)
    GROUP BY ALL
)
SELECT query_name, partition_id, next_offset,
       count(log_offset) FILTER (unread) AS backlog_messages,
       coalesce(sum(octet_length(payload)) FILTER (unread), 0)::BIGINT AS backlog_bytes,
       min(ingest_time) FILTER (unread) AS oldest_waiting
FROM (
    SELECT *, next_offset IS NULL OR log_offset >= next_offset AS unread
    FROM cursors LEFT JOIN input USING (partition_id)
)
GROUP BY ALL
