SELECT order_id, customer_id, store_id, order_ts, status
FROM purchase_orders
WHERE customer_id = 1
