WITH latest AS (
    SELECT order_id, arg_max(status, changed_at) AS status, MAX(changed_at) AS changed_at
    FROM order_status_changes GROUP BY 1
), known_customers AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_snapshots
)
SELECT o.order_id, l.status, l.changed_at, COUNT(*) AS fact_lines, CAST(SUM(ol.line_amount) AS DECIMAL(22,2)) AS fact_revenue
FROM latest l JOIN purchase_orders o ON o.order_id = l.order_id JOIN order_lines ol ON ol.order_id = o.order_id
WHERE l.status IN ('returned', 'cancelled') AND o.status = 'completed'
  AND o.store_id IN (SELECT store_id FROM stores) AND ol.product_id IN (SELECT product_id FROM products)
  AND o.customer_id IN (SELECT customer_id FROM known_customers)
GROUP BY 1, 2, 3
