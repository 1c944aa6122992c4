SELECT CASE WHEN delivery_no <= (SELECT max(delivery_no) // 2 FROM input) THEN 1 ELSE 2 END
           AS run_no,
       destination, user_id, amount, raw_timestamp, source, error_reason
FROM survivors
