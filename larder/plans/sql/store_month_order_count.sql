SELECT CAST(COUNT(*) AS BIGINT) AS orders
FROM purchase_orders
WHERE store_id = 3
  AND order_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND order_ts < TIMESTAMPTZ '2025-02-01 00:00:00+00'
