SELECT ol.order_line_id, ol.order_id, ol.product_id, ol.quantity, ol.line_amount
FROM order_lines ol
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = ol.order_id)
