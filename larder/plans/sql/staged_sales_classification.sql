SELECT s.order_id, s.order_line_id, s.sale_ts, s.customer_id, s.product_id, s.store_id,
       s.quantity, s.unit_price, s.line_amount, s.received_at,
       CASE
           WHEN s.quantity IS NULL OR s.quantity <= 0 THEN 'quantity_not_positive'
           WHEN s.unit_price IS NULL OR s.unit_price < 0 THEN 'unit_price_invalid'
           WHEN s.line_amount IS NULL OR s.line_amount < 0 THEN 'line_amount_invalid'
           WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id) THEN 'unknown_customer'
           WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id) THEN 'unknown_product'
           WHEN NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id) THEN 'unknown_store'
       END AS violation
FROM staged_sales s
