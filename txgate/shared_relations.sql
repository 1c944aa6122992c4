-- Relations that the statements in the sql/ folders build on. Times are UTC without a zone.

log_messages AS NOT MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(ingest_time)) AS ingest_time),
           try(decode(payload)) AS line,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM (
        SELECT 'input' AS topic, * FROM txn_messages
        UNION ALL SELECT 'valid', * FROM valid_messages
        UNION ALL SELECT 'dlq', * FROM dlq_messages
    )
),

log_records AS NOT MATERIALIZED (
    SELECT *,
           doc ->> '$.user_id' AS user_id,
           CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.amount' AS BIGINT) END AS amount,
           doc ->> '$.timestamp' AS raw_timestamp,
           doc ->> '$.source' AS source,
           doc ->> '$.error_reason' AS stored_reason
    FROM log_messages
    UNION ALL BY NAME
    SELECT DISTINCT 'archive' AS topic,
           * REPLACE (make_timestamp(epoch_us(ingest_time)) AS ingest_time)
    FROM txn_archive
),

checked AS NOT MATERIALIZED (
    SELECT *,
           nullif(concat_ws(' | ',
               CASE WHEN coalesce(user_id, '') = '' OR coalesce(raw_timestamp, '') = ''
                         OR amount IS NULL THEN 'MISSING_MANDATORY_FIELD' END,
               CASE WHEN event_time IS NULL THEN 'INVALID_TIMESTAMP_FORMAT' END,
               CASE WHEN amount NOT BETWEEN 1 AND 10000000 THEN 'AMOUNT_OUT_OF_RANGE' END,
               CASE WHEN source NOT IN ('mobile', 'web', 'pos') THEN 'INVALID_SOURCE' END,
               CASE WHEN raw_timestamp IS NOT NULL AND event_time IS NULL
                    THEN 'LATE_EVENT_EXPIRED' END), '') AS error_reason,
           error_reason IS NULL AS is_valid,
           CASE WHEN error_reason IS NULL THEN 'valid' ELSE 'dlq' END AS destination,
           coalesce(string_split(error_reason, ' | '), []) AS validation_errors,
           epoch_us(ingest_time) - epoch_us(event_time) AS lag_us
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(raw_timestamp,
                             '\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d[Zz]')
                         AND raw_timestamp NOT LIKE '0000%'
                    THEN try_strptime(upper(raw_timestamp), '%Y-%m-%dT%H:%M:%SZ')
               END AS event_time,
               (ingest_time, partition_id, log_offset) AS arrival,
               ingest_time::DATE AS ingest_date,
               coalesce(source, 'none') AS source_label
        FROM log_records
    )
),

archive AS (SELECT * FROM checked WHERE topic = 'archive'),
valid_topic AS (SELECT * FROM checked WHERE topic = 'valid'),
dead_letters AS (SELECT * FROM checked WHERE topic = 'dlq'),
input AS (
    SELECT *,
           time_bucket(INTERVAL 6 HOUR, ingest_time) AS delivery_start,
           dense_rank() OVER (ORDER BY time_bucket(INTERVAL 6 HOUR, ingest_time)) AS delivery_no
    FROM checked WHERE topic = 'input'
),

archive_firsts AS (
    SELECT * FROM archive
    QUALIFY row_number() OVER (PARTITION BY user_id, raw_timestamp ORDER BY arrival) = 1
),
accepted_history AS (SELECT * FROM archive_firsts WHERE is_valid),
accepted_input AS (
    SELECT * FROM input
    QUALIFY row_number() OVER (PARTITION BY user_id, raw_timestamp ORDER BY arrival) = 1
            AND is_valid
),

archive_minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', min(ingest_time)),
                                  max(ingest_time), INTERVAL 1 MINUTE)) AS window_start
    FROM archive
),

ledger AS (
    SELECT user_id, raw_timestamp, amount, source, event_time, ingest_time AS first_seen,
           max(ingest_time) OVER same_key AS last_seen, count(*) OVER same_key AS copies
    FROM valid_topic
    WHERE is_valid
    WINDOW same_key AS (PARTITION BY user_id, raw_timestamp)
    QUALIFY row_number() OVER (PARTITION BY user_id, raw_timestamp ORDER BY arrival) = 1
),

reported AS (
    SELECT make_timestamp(epoch_us(window_start)) AS window_start,
           sum(transaction_count)::BIGINT AS transaction_count,
           sum(total_amount)::BIGINT AS total_amount
    FROM (
        SELECT * FROM window_snapshots
        QUALIFY row_number() OVER (PARTITION BY run_id, window_start ORDER BY batch_id DESC) = 1
    )
    GROUP BY ALL
),

-- What the streaming job gets to compare in each scenario.
scenarios AS NOT MATERIALIZED (
    SELECT 'standard' AS scenario, * FROM input
    UNION ALL SELECT 'backlog skipped', * FROM input WHERE delivery_no <> 1
    UNION ALL SELECT 'delivery lost', * FROM input WHERE delivery_no <> 3
    UNION ALL SELECT 'guarded', * FROM input WHERE coalesce(lag_us, 0) >= -180000000
),

watermarks AS (
    SELECT scenario, delivery_no,
           max(max(event_time)) OVER (PARTITION BY scenario ORDER BY delivery_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 3 MINUTE AS watermark
    FROM scenarios
    GROUP BY scenario, delivery_no
),

streamed AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN event_time <= watermark THEN 'late'
                WHEN row_number() OVER (
                         PARTITION BY scenario, user_id, raw_timestamp,
                                      CASE WHEN event_time IS NULL THEN delivery_no END
                         ORDER BY arrival) > 1 THEN 'repeat'
                ELSE 'first' END AS fate
    FROM scenarios JOIN watermarks USING (scenario, delivery_no)
),
stream AS (SELECT * FROM streamed WHERE scenario = 'standard'),
survivors AS (SELECT * FROM stream WHERE fate = 'first'),
valid_survivors AS (SELECT * FROM survivors WHERE is_valid),

stream_report AS (
    SELECT date_trunc('minute', event_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end,
           count(*) AS transaction_count,
           sum(amount)::BIGINT AS total_amount,
           (sum(count(*)) OVER (ORDER BY window_start))::BIGINT AS running_total
    FROM valid_survivors
    GROUP BY window_start
)
