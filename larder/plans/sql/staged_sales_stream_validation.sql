SELECT s.order_id, s.order_line_id, s.sale_ts, s.customer_id, s.product_id, s.store_id,
       s.quantity, s.unit_price, s.line_amount, s.received_at
FROM staged_sales s
WHERE s.quantity > 0 AND s.unit_price >= 0 AND s.line_amount >= 0
  AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
  AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
  AND EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id)
