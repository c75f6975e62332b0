SELECT o.order_id, o.order_ts, s.store_name, s.region
FROM purchase_orders o
JOIN stores s ON s.store_id = o.store_id
