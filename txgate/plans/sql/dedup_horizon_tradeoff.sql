WITH repeats AS (
    SELECT amount, is_valid,
           epoch_us(ingest_time) - epoch_us(first(ingest_time) OVER copies) AS delay_us
    FROM archive
    WHERE user_id <> '' AND event_time IS NOT NULL
    WINDOW copies AS (PARTITION BY user_id, raw_timestamp ORDER BY arrival)
    QUALIFY row_number() OVER copies > 1
)
SELECT horizon_seconds, (SELECT count(*) FROM repeats) AS repeats,
       count(delay_us) AS missed_repeats,
       coalesce(sum(amount) FILTER (is_valid), 0)::BIGINT AS missed_valid_amount
FROM (SELECT unnest([1, 10, 60, 180, 3600, 86400, 604800])::BIGINT AS horizon_seconds)
LEFT JOIN repeats ON delay_us > horizon_seconds * 1000000
GROUP BY horizon_seconds
