SELECT partition_id, log_offset, user_id,
       CASE json_type(doc, '$.amount')
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN 'object'
           ELSE if(regexp_full_match(doc ->> '$.amount', '-?\d+'), 'big_integer', 'decimal')
       END AS found_type,
       error_reason || ' | INVALID_AMOUNT_TYPE' AS error_reason
FROM input
WHERE amount IS NULL AND json_type(doc, '$.amount') <> 'NULL'
