SELECT record_id, arrived_at, log_line, reason FROM checked_record WHERE reason IS NOT NULL
