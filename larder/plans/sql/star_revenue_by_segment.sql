-- A sale takes the segment of its customer's last version opened on or before
-- the sale date; the first version covers every earlier day.  A version opens
-- at the customer's first row and at each later snapshot row whose city or
-- segment differs from the row before it.
WITH known_customers AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_snapshots
), facts AS (
    SELECT o.customer_id, o.store_id, ol.line_amount,
           CAST(timezone('UTC', o.order_ts) AS DATE) AS sale_date
    FROM purchase_orders o
    JOIN order_lines ol ON ol.order_id = o.order_id
    WHERE o.status = 'completed' AND o.order_ts > TIMESTAMPTZ '1900-01-01 00:00:00+00'
      AND EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id)
      AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = ol.product_id)
      AND EXISTS (SELECT 1 FROM known_customers k WHERE k.customer_id = o.customer_id)
), events AS (
    SELECT customer_id, 0 AS phase, NULL::DATE AS snapshot_date, city, segment FROM customers
    UNION ALL
    SELECT DISTINCT customer_id, 1, snapshot_date, city, segment FROM customer_snapshots
), lined AS (
    SELECT *, LAG(phase) OVER w AS prev_phase, LAG(city) OVER w AS prev_city, LAG(segment) OVER w AS prev_segment
    FROM events
    WINDOW w AS (PARTITION BY customer_id ORDER BY phase, snapshot_date)
), versions AS (
    SELECT customer_id, segment,
           CASE WHEN prev_phase IS NULL THEN DATE '0001-01-01' ELSE snapshot_date END AS opened
    FROM lined
    WHERE prev_phase IS NULL OR city IS DISTINCT FROM prev_city OR segment IS DISTINCT FROM prev_segment
), placed AS (
    SELECT f.*, (SELECT arg_max(v.segment, v.opened) FROM versions v
                 WHERE v.customer_id = f.customer_id AND v.opened <= f.sale_date) AS segment
    FROM facts f
)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       s.region, p.segment, CAST(SUM(p.line_amount) AS DECIMAL(22,2)) AS revenue
FROM placed p JOIN stores s ON s.store_id = p.store_id
GROUP BY 1, 2, 3, 4
