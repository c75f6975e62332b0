SELECT (SELECT COUNT(*) FROM customers)::BIGINT AS customers,
       (SELECT COUNT(*) FROM stores)::BIGINT AS stores,
       (SELECT COUNT(*) FROM products)::BIGINT AS products,
       (SELECT COUNT(*) FROM purchase_orders)::BIGINT AS purchase_orders,
       (SELECT COUNT(*) FROM order_lines)::BIGINT AS order_lines
