SELECT 'transactions_' || destination AS topic,
       json_merge_patch('{}', json_object(
           'user_id', user_id, 'amount', amount, 'timestamp', raw_timestamp, 'source', source,
           'is_valid', is_valid, 'error_reason', error_reason
       ))::VARCHAR AS value
FROM survivors
