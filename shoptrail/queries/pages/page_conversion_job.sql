SELECT 'task-1' AS taskId, step, pageSplit, ratio FROM checkout_conversion
