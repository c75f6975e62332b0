-- A completed line after the 1900 mark is loaded when its store and product
-- exist and its customer has a version on the sale date.  Versions chain
-- without gaps from the first one, which starts at the earlier of sign-up and
-- first order, so a known customer is covered on every day of its orders.
WITH known_customers AS (
    SELECT customer_id FROM customers
    UNION SELECT customer_id FROM customer_snapshots
), batch AS (
    SELECT o.order_ts, o.customer_id, o.store_id, ol.product_id, ol.line_amount
    FROM purchase_orders o JOIN order_lines ol ON ol.order_id = o.order_id
    WHERE o.status = 'completed' AND o.order_ts > TIMESTAMPTZ '1900-01-01 00:00:00+00'
)
SELECT CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(SUM(line_amount) AS DECIMAL(22,2)) AS fact_revenue,
       CAST(MIN(strftime(timezone('UTC', order_ts), '%Y%m%d')) AS INTEGER) AS first_date_key,
       CAST(MAX(strftime(timezone('UTC', order_ts), '%Y%m%d')) AS INTEGER) AS last_date_key
FROM batch b
WHERE EXISTS (SELECT 1 FROM stores s WHERE s.store_id = b.store_id)
  AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = b.product_id)
  AND EXISTS (SELECT 1 FROM known_customers k WHERE k.customer_id = b.customer_id)
