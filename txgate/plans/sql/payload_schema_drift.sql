SELECT member_name, json_type, count(*) AS messages,
       min(ingest_time) AS first_seen, max(ingest_time) AS last_seen,
       CASE WHEN member_name NOT IN ('user_id', 'amount', 'timestamp', 'source')
                THEN 'unknown_member'
            WHEN json_type IN ('null', if(member_name = 'amount', 'number', 'string'))
                THEN 'declared'
            ELSE 'wrong_type' END AS status
FROM (
    SELECT ingest_time, member_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
                ELSE 'number' END AS json_type
    FROM (
        SELECT ingest_time, unnest(json_keys(doc)) AS member_name,
               unnest(json_type(doc, '$.*')) AS kind
        FROM input
    )
)
GROUP BY member_name, json_type
