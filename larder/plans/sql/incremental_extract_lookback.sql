SELECT ol.order_line_id, o.order_id, o.order_ts, o.customer_id, o.store_id, ol.product_id,
       ol.quantity, ol.line_amount
FROM purchase_orders o
JOIN order_lines ol ON ol.order_id = o.order_id
WHERE o.status = 'completed'
  AND o.order_ts > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 3 DAY
