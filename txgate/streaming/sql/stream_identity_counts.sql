SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS identities
FROM survivors
WHERE date_trunc('minute', event_time) + INTERVAL 4 MINUTE <= (SELECT max(event_time) FROM input)
GROUP BY window_start
