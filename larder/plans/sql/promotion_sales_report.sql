WITH known_customers AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_snapshots
), members AS (
    SELECT promotion_id, promotion_name, start_date, end_date FROM promotions
    UNION ALL SELECT -1, 'No Promotion', NULL, NULL
), sold AS (
    SELECT o.order_id, ol.line_amount, CAST(timezone('UTC', o.order_ts) AS DATE) AS day, COALESCE(p.promotion_id, -1) AS promotion_id
    FROM purchase_orders o JOIN order_lines ol ON ol.order_id = o.order_id
    LEFT JOIN line_promotions lp ON lp.order_line_id = ol.order_line_id
    LEFT JOIN promotions p ON p.promotion_id = lp.promotion_id
    WHERE o.status = 'completed' AND o.store_id IN (SELECT store_id FROM stores)
      AND ol.product_id IN (SELECT product_id FROM products)
      AND o.customer_id IN (SELECT customer_id FROM known_customers)
)
SELECT m.promotion_id, m.promotion_name, COUNT(DISTINCT s.order_id) AS orders, COUNT(s.order_id) AS lines,
       CAST(COALESCE(SUM(s.line_amount), 0) AS DECIMAL(22,2)) AS revenue,
       COUNT(*) FILTER (WHERE s.day < m.start_date OR s.day > m.end_date) AS lines_outside_dates
FROM members m LEFT JOIN sold s ON s.promotion_id = m.promotion_id
GROUP BY 1, 2
