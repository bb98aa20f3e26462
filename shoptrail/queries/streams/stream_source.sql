SELECT record_id, arrived_at, log_line FROM checked_record
