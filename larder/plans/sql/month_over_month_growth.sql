-- Growth is rounded half away from zero on exact decimals: the ratio is taken
-- in units of 1e-12 percent before rounding to one place.
WITH monthly AS (
    SELECT CAST(date_trunc('month', timezone('UTC', o.order_ts)) AS DATE) AS month,
           SUM(CAST(ol.line_amount * 100 AS HUGEINT)) AS cents
    FROM purchase_orders o
    JOIN order_lines ol ON ol.order_id = o.order_id
    WHERE o.status = 'completed'
    GROUP BY 1
), prev AS (
    SELECT month, cents, LAG(cents) OVER (ORDER BY month) AS prev_cents FROM monthly
)
SELECT month,
       CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(prev_cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS prev_month,
       CASE WHEN prev_cents IS NULL OR prev_cents = 0 THEN NULL
            ELSE CAST(CAST(sign((cents - prev_cents) * prev_cents)
                           * ((2 * abs(1000 * (cents - prev_cents)) + abs(prev_cents)) // (2 * abs(prev_cents)))
                      AS DECIMAL(38,1)) * 0.1 AS DECIMAL(38,1))
       END AS growth_pct
FROM prev
ORDER BY month
