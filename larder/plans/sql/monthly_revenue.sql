SELECT CAST(date_trunc('month', timezone('UTC', o.order_ts)) AS DATE) AS month,
       CAST(SUM(ol.line_amount) AS DECIMAL(22,2)) AS revenue
FROM purchase_orders o
JOIN order_lines ol ON ol.order_id = o.order_id
WHERE o.status = 'completed'
GROUP BY 1
ORDER BY 1
