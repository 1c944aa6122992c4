SELECT date_trunc('hour', ingest_time) AS hour_start,
       count(*) AS records,
       count(error_reason) AS rejected,
       if(rejected * 5 > records, 'held', 'published') AS status,
       if(status = 'published', records - rejected, 0) AS published_rows,
       if(status = 'held', records - rejected, 0) AS held_rows
FROM archive_firsts
GROUP BY hour_start
