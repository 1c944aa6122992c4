WITH parts AS (
    SELECT *,
           translate(trim(source, ' ' || chr(9)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           regexp_extract(raw_timestamp,
               '^ *(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?'
               || '(?:Z|([+-])(\d\d):([0-5]\d))? *$', ['day', 'clock', 'sign', 'hh', 'mm']) AS t
    FROM dead_letters
),
timed AS (
    SELECT *,
           coalesce(try_cast(t.sign || t.hh AS INT) * 60 + try_cast(t.sign || t.mm AS INT), 0)
               AS minutes_east,
           CASE WHEN abs(minutes_east) <= 18 * 60 AND t.day NOT LIKE '0000%'
                THEN try_cast(t.day || ' ' || t.clock AS TIMESTAMP) - to_minutes(minutes_east)
           END AS instant
    FROM parts
),
mended AS (
    SELECT partition_id, log_offset, user_id, amount,
           coalesce(strftime(instant, '%Y-%m-%dT%H:%M:%SZ'), raw_timestamp) AS raw_timestamp,
           if(folded IN ('mobile', 'web', 'pos'), folded, source) AS source,
           [code FOR code IN validation_errors IF NOT CASE
               WHEN code = 'INVALID_SOURCE' THEN folded IN ('mobile', 'web', 'pos')
               ELSE code IN ('INVALID_TIMESTAMP_FORMAT', 'LATE_EVENT_EXPIRED')
                    AND instant IS NOT NULL END] AS remaining
    FROM timed
)
SELECT * EXCLUDE (remaining), nullif(array_to_string(remaining, ' | '), '') AS error_reason,
       if(remaining = [], 'released', 'parked') AS outcome
FROM mended
