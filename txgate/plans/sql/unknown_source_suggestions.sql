WITH unknown AS (
    SELECT source, count(*) AS records, count(*) FILTER (error_reason = 'INVALID_SOURCE') AS rescuable
    FROM archive
    WHERE source NOT IN ('mobile', 'web', 'pos')
    GROUP BY source
),
-- levenshtein counts bytes here, so each non-ASCII character becomes one that matches nothing.
measured AS (
    SELECT *, levenshtein(
        lower(regexp_replace(trim(source, ' ' || chr(9)), '[^\x00-\x7F]', '?', 'g')), allowed) AS d
    FROM (SELECT *, unnest(['mobile', 'web', 'pos']) AS allowed FROM unknown)
)
SELECT source, records, rescuable, min(d) AS distance,
       first(allowed ORDER BY d, allowed) FILTER (d <= 2) AS suggestion
FROM measured
GROUP BY ALL
