SELECT json_merge_patch('{}', json_object(
           'user_id', user_id, 'amount', amount, 'timestamp', raw_timestamp, 'source', source
       ))::VARCHAR AS value
FROM archive
