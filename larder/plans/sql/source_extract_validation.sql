SELECT 'customers' AS table_name, 'pk_unique' AS rule_name,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))::BIGINT AS failed
UNION ALL SELECT 'customers', 'segment_allowed', (SELECT COUNT(*) FROM customers WHERE segment NOT IN ('Standard', 'Loyalty', 'Premium'))::BIGINT
UNION ALL SELECT 'stores', 'pk_unique', (SELECT COUNT(*) FROM (SELECT store_id FROM stores WHERE store_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))::BIGINT
UNION ALL SELECT 'stores', 'region_allowed', (SELECT COUNT(*) FROM stores WHERE region NOT IN ('North', 'South', 'East', 'West'))::BIGINT
UNION ALL SELECT 'products', 'pk_unique', (SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))::BIGINT
UNION ALL SELECT 'products', 'unit_price_nonnegative', (SELECT COUNT(*) FROM products WHERE unit_price < 0)::BIGINT
UNION ALL SELECT 'purchase_orders', 'pk_unique', (SELECT COUNT(*) FROM (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))::BIGINT
UNION ALL SELECT 'purchase_orders', 'customer_exists', (SELECT COUNT(*) FROM purchase_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))::BIGINT
UNION ALL SELECT 'purchase_orders', 'store_exists', (SELECT COUNT(*) FROM purchase_orders o WHERE o.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id))::BIGINT
UNION ALL SELECT 'purchase_orders', 'status_allowed', (SELECT COUNT(*) FROM purchase_orders WHERE status NOT IN ('completed', 'cancelled', 'returned'))::BIGINT
UNION ALL SELECT 'order_lines', 'pk_unique', (SELECT COUNT(*) FROM (SELECT order_line_id FROM order_lines WHERE order_line_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))::BIGINT
UNION ALL SELECT 'order_lines', 'order_exists', (SELECT COUNT(*) FROM order_lines l WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = l.order_id))::BIGINT
UNION ALL SELECT 'order_lines', 'product_exists', (SELECT COUNT(*) FROM order_lines l WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))::BIGINT
UNION ALL SELECT 'order_lines', 'quantity_positive', (SELECT COUNT(*) FROM order_lines WHERE quantity <= 0)::BIGINT
UNION ALL SELECT 'order_lines', 'line_amount_nonnegative', (SELECT COUNT(*) FROM order_lines WHERE line_amount < 0)::BIGINT
UNION ALL SELECT 'customers', 'not_null', (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL OR full_name IS NULL OR city IS NULL OR segment IS NULL OR signup_date IS NULL)::BIGINT
UNION ALL SELECT 'stores', 'not_null', (SELECT COUNT(*) FROM stores WHERE store_id IS NULL OR store_name IS NULL OR region IS NULL)::BIGINT
UNION ALL SELECT 'products', 'not_null', (SELECT COUNT(*) FROM products WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL OR unit_price IS NULL)::BIGINT
UNION ALL SELECT 'purchase_orders', 'not_null', (SELECT COUNT(*) FROM purchase_orders WHERE order_id IS NULL OR customer_id IS NULL OR store_id IS NULL OR order_ts IS NULL OR status IS NULL)::BIGINT
UNION ALL SELECT 'order_lines', 'not_null', (SELECT COUNT(*) FROM order_lines WHERE order_line_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR line_amount IS NULL)::BIGINT
