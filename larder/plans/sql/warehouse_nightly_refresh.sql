-- Customer versions: a customer's extract row (or, for a customer first seen
-- in a snapshot, that snapshot row) opens a version, and so does every later
-- snapshot row whose city or segment differs from the row before it.
WITH known_customers AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_snapshots
), facts AS (
    SELECT o.order_id, o.store_id, ol.product_id, ol.quantity, ol.line_amount, p.unit_price,
           CAST(timezone('UTC', o.order_ts) AS DATE) AS sale_date
    FROM purchase_orders o
    JOIN order_lines ol ON ol.order_id = o.order_id
    JOIN products p ON p.product_id = ol.product_id
    WHERE o.status = 'completed' AND o.order_ts > TIMESTAMPTZ '1900-01-01 00:00:00+00'
      AND EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id)
      AND EXISTS (SELECT 1 FROM known_customers k WHERE k.customer_id = o.customer_id)
), span AS (
    SELECT LEAST(DATE '2023-01-01', make_date(year(MIN(CAST(timezone('UTC', order_ts) AS DATE))), 1, 1)) AS first_day,
           GREATEST(DATE '2032-12-31', make_date(year(MAX(CAST(timezone('UTC', order_ts) AS DATE))), 12, 31)) AS last_day
    FROM purchase_orders
), events AS (
    SELECT customer_id, 0 AS phase, NULL::DATE AS snapshot_date, city, segment FROM customers
    UNION ALL
    SELECT DISTINCT customer_id, 1, snapshot_date, city, segment FROM customer_snapshots
), lined AS (
    SELECT *, LAG(phase) OVER w AS prev_phase, LAG(city) OVER w AS prev_city, LAG(segment) OVER w AS prev_segment
    FROM events
    WINDOW w AS (PARTITION BY customer_id ORDER BY phase, snapshot_date)
), batch AS (
    SELECT o.order_ts FROM purchase_orders o JOIN order_lines ol ON ol.order_id = o.order_id
    WHERE o.status = 'completed' AND o.order_ts > TIMESTAMPTZ '1900-01-01 00:00:00+00'
)
SELECT (SELECT CAST(last_day - first_day + 1 AS BIGINT) FROM span) AS dim_date_rows,
       (SELECT CAST(COUNT(DISTINCT store_id) AS BIGINT) FROM stores) AS dim_store_rows,
       (SELECT CAST(COUNT(DISTINCT product_id) AS BIGINT) FROM products) AS dim_product_rows,
       (SELECT CAST(COUNT(DISTINCT promotion_id) + 1 AS BIGINT) FROM promotions) AS dim_promotion_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM lined
         WHERE prev_phase IS NULL OR city IS DISTINCT FROM prev_city OR segment IS DISTINCT FROM prev_segment) AS dim_customer_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM facts) AS fact_rows,
       (SELECT CAST(SUM(line_amount) AS DECIMAL(22,2)) FROM facts) AS fact_revenue,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM batch) - (SELECT COUNT(*) FROM facts) AS unresolved_rows,
       (SELECT MAX(order_ts) FROM batch) AS high_water_mark
