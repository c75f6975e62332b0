-- Completed revenue, distinct orders and mean line value per region; the mean
-- is rounded half away from zero in integer cents.
WITH lines AS (
    SELECT s.region, o.order_id, CAST(ol.line_amount * 100 AS HUGEINT) AS cents, ol.line_amount
    FROM purchase_orders o
    JOIN order_lines ol ON ol.order_id = o.order_id
    JOIN stores s ON s.store_id = o.store_id
    WHERE o.status = 'completed'
), agg AS (
    SELECT region, COUNT(DISTINCT order_id) AS orders, SUM(line_amount) AS revenue,
           SUM(cents) AS cents, COUNT(*) AS n
    FROM lines GROUP BY region
)
SELECT region, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS avg_line_value
FROM agg
ORDER BY revenue DESC
