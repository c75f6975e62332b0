SELECT s.region,
       CAST(date_trunc('month', timezone('UTC', o.order_ts)) AS DATE) AS month,
       CAST(SUM(ol.line_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders
FROM purchase_orders o
JOIN order_lines ol ON ol.order_id = o.order_id
JOIN stores s ON s.store_id = o.store_id
WHERE o.status = 'completed'
GROUP BY 1, 2
ORDER BY 2, 1
