SELECT run_id, step_name, started_at, finished_at, rows_read, rows_loaded, rows_rejected, status
FROM run_audit
ORDER BY run_id DESC
LIMIT 5
