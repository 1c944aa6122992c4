WITH reasons AS (
    SELECT ingest_date, user_id, error_reason, count(*) AS n
    FROM archive
    WHERE user_id <> ''
    GROUP BY ALL
),
users AS (
    SELECT ingest_date, user_id,
           (sum(n) FILTER (error_reason IS NOT NULL))::BIGINT AS rejected,
           sum(n)::BIGINT AS records,
           first(error_reason ORDER BY n DESC, error_reason) FILTER (error_reason IS NOT NULL)
               AS top_reason
    FROM reasons
    GROUP BY ALL
)
SELECT ingest_date,
       (row_number() OVER (PARTITION BY ingest_date ORDER BY rejected DESC, user_id))::INT AS place,
       user_id, rejected, records, top_reason
FROM users
WHERE rejected > 0
QUALIFY place <= 10
