SELECT o.order_id, o.customer_id, o.store_id, o.order_ts, o.status
FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines ol WHERE ol.order_id = o.order_id)
