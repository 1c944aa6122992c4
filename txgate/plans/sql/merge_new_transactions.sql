SELECT user_id, raw_timestamp,
       coalesce(l.amount, n.amount) AS amount,
       if(l.copies IS NULL, n.source, l.source) AS source,
       coalesce(l.first_seen, n.ingest_time) AS first_seen,
       greatest(l.last_seen, n.ingest_time) AS last_seen,
       CASE WHEN l.copies IS NULL THEN 'inserted'
            WHEN n.ingest_time IS NULL THEN 'untouched' ELSE 'matched' END AS merge_action,
       merge_action = 'matched' AND (l.amount <> n.amount OR l.source IS DISTINCT FROM n.source)
           AS disputed
FROM ledger l FULL JOIN accepted_input n USING (user_id, raw_timestamp)
