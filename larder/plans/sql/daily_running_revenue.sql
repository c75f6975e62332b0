WITH daily AS (
    SELECT CAST(timezone('UTC', o.order_ts) AS DATE) AS day,
           SUM(CAST(ol.line_amount * 100 AS HUGEINT)) AS cents
    FROM purchase_orders o
    JOIN order_lines ol ON ol.order_id = o.order_id
    WHERE o.status = 'completed'
    GROUP BY 1
), framed AS (
    SELECT day, cents,
           SUM(cents) OVER (ORDER BY day) AS run_cents,
           SUM(cents) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS win_cents,
           COUNT(*) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS win_n
    FROM daily
)
SELECT day,
       CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(run_cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS running_total,
       CAST(CAST(sign(win_cents) * ((2 * abs(win_cents) + win_n) // (2 * win_n)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS moving_average_7_rows
FROM framed
ORDER BY day
