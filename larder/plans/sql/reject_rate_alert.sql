SELECT CASE WHEN rows_read = 0 THEN NULL
            ELSE CAST(rows_rejected AS HUGEINT) * 100 > CAST(rows_read AS HUGEINT) END AS should_alert
FROM run_audit
ORDER BY run_id DESC
LIMIT 1
