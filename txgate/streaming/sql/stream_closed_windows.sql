SELECT *
FROM stream_report
WHERE window_end <= (SELECT max(event_time) - INTERVAL 3 MINUTE FROM input)
