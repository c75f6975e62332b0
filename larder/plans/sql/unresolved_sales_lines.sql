-- Completed lines after the 1900 mark that no store, product or customer
-- version resolves; a known customer's versions cover every day of its orders.
WITH known_customers AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_snapshots
)
SELECT ol.order_line_id, o.order_id, o.order_ts, o.customer_id, o.store_id, ol.product_id,
       ol.quantity, ol.line_amount
FROM purchase_orders o JOIN order_lines ol ON ol.order_id = o.order_id
WHERE o.status = 'completed' AND o.order_ts > TIMESTAMPTZ '1900-01-01 00:00:00+00'
  AND NOT (EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id)
           AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = ol.product_id)
           AND EXISTS (SELECT 1 FROM known_customers k WHERE k.customer_id = o.customer_id))
