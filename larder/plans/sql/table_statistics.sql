SELECT 'customers' AS table_name, column_name, (SELECT COUNT(*) FROM customers) AS row_count, null_count, distinct_count FROM (
    SELECT 'customer_id' AS column_name, COUNT(*) - COUNT(customer_id) AS null_count, COUNT(DISTINCT customer_id) AS distinct_count FROM customers
    UNION ALL SELECT 'full_name', COUNT(*) - COUNT(full_name), COUNT(DISTINCT full_name) FROM customers
    UNION ALL SELECT 'email', COUNT(*) - COUNT(email), COUNT(DISTINCT email) FROM customers
    UNION ALL SELECT 'city', COUNT(*) - COUNT(city), COUNT(DISTINCT city) FROM customers
    UNION ALL SELECT 'segment', COUNT(*) - COUNT(segment), COUNT(DISTINCT segment) FROM customers
    UNION ALL SELECT 'signup_date', COUNT(*) - COUNT(signup_date), COUNT(DISTINCT signup_date) FROM customers)
UNION ALL
SELECT 'stores', column_name, (SELECT COUNT(*) FROM stores), null_count, distinct_count FROM (
    SELECT 'store_id' AS column_name, COUNT(*) - COUNT(store_id) AS null_count, COUNT(DISTINCT store_id) AS distinct_count FROM stores
    UNION ALL SELECT 'store_name', COUNT(*) - COUNT(store_name), COUNT(DISTINCT store_name) FROM stores
    UNION ALL SELECT 'region', COUNT(*) - COUNT(region), COUNT(DISTINCT region) FROM stores)
UNION ALL
SELECT 'products', column_name, (SELECT COUNT(*) FROM products), null_count, distinct_count FROM (
    SELECT 'product_id' AS column_name, COUNT(*) - COUNT(product_id) AS null_count, COUNT(DISTINCT product_id) AS distinct_count FROM products
    UNION ALL SELECT 'product_name', COUNT(*) - COUNT(product_name), COUNT(DISTINCT product_name) FROM products
    UNION ALL SELECT 'category', COUNT(*) - COUNT(category), COUNT(DISTINCT category) FROM products
    UNION ALL SELECT 'unit_price', COUNT(*) - COUNT(unit_price), COUNT(DISTINCT unit_price) FROM products)
UNION ALL
SELECT 'purchase_orders', column_name, (SELECT COUNT(*) FROM purchase_orders), null_count, distinct_count FROM (
    SELECT 'order_id' AS column_name, COUNT(*) - COUNT(order_id) AS null_count, COUNT(DISTINCT order_id) AS distinct_count FROM purchase_orders
    UNION ALL SELECT 'customer_id', COUNT(*) - COUNT(customer_id), COUNT(DISTINCT customer_id) FROM purchase_orders
    UNION ALL SELECT 'store_id', COUNT(*) - COUNT(store_id), COUNT(DISTINCT store_id) FROM purchase_orders
    UNION ALL SELECT 'order_ts', COUNT(*) - COUNT(order_ts), COUNT(DISTINCT order_ts) FROM purchase_orders
    UNION ALL SELECT 'status', COUNT(*) - COUNT(status), COUNT(DISTINCT status) FROM purchase_orders)
UNION ALL
SELECT 'order_lines', column_name, (SELECT COUNT(*) FROM order_lines), null_count, distinct_count FROM (
    SELECT 'order_line_id' AS column_name, COUNT(*) - COUNT(order_line_id) AS null_count, COUNT(DISTINCT order_line_id) AS distinct_count FROM order_lines
    UNION ALL SELECT 'order_id', COUNT(*) - COUNT(order_id), COUNT(DISTINCT order_id) FROM order_lines
    UNION ALL SELECT 'product_id', COUNT(*) - COUNT(product_id), COUNT(DISTINCT product_id) FROM order_lines
    UNION ALL SELECT 'quantity', COUNT(*) - COUNT(quantity), COUNT(DISTINCT quantity) FROM order_lines
    UNION ALL SELECT 'line_amount', COUNT(*) - COUNT(line_amount), COUNT(DISTINCT line_amount) FROM order_lines)
