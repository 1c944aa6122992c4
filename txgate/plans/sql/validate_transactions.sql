SELECT partition_id, log_offset, validation_errors, is_valid, error_reason
FROM archive
