WITH firsts AS (
    SELECT topic, user_id, raw_timestamp, count(*) AS copies, min(ingest_time) AS first_seen,
           first(amount ORDER BY arrival) AS amount,
           first(stored_reason ORDER BY arrival) AS reason
    FROM checked
    WHERE topic IN ('valid', 'dlq')
    GROUP BY ALL
)
SELECT user_id, raw_timestamp, v.copies AS valid_copies, d.copies AS dlq_copies,
       v.amount AS valid_amount, d.amount AS dlq_amount, d.reason AS error_reason,
       CASE WHEN v.first_seen < d.first_seen THEN 'valid'
            WHEN v.first_seen > d.first_seen THEN 'dlq' ELSE 'tie' END AS first_output
FROM firsts v JOIN firsts d USING (user_id, raw_timestamp)
WHERE v.topic = 'valid' AND d.topic = 'dlq'
