SELECT COUNT(*) FILTER (WHERE step_name = 'load_fact_sales' AND status = 'success'
                          AND finished_at > TIMESTAMPTZ '2025-11-23 08:00:00+00' - INTERVAL 26 HOUR) = 0
       AS should_alert
FROM run_audit
