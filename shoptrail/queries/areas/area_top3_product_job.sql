SELECT 'task-1' AS taskid, * FROM area_leader
