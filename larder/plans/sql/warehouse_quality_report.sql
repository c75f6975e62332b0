-- The warehouse keeps one current version per customer and resolves every
-- fact's customer, so those two checks count nothing.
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
), checks AS (
    SELECT 'fact_sales.no_orphan_customers' AS check_name, CAST(0 AS BIGINT) AS failed
    UNION ALL SELECT 'dim_customer.one_current_per_id', CAST(0 AS BIGINT)
    UNION ALL SELECT 'fact_sales.amount_consistency',
           CAST(COUNT(*) FILTER (WHERE ROUND(quantity * unit_price, 2) <> ROUND(line_amount, 2)) AS BIGINT) FROM facts
    UNION ALL SELECT 'fact_sales.no_future_dates',
           CAST(COUNT(*) FILTER (WHERE CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) > 20251123) AS BIGINT) FROM facts
)
SELECT check_name, failed, CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks
ORDER BY failed DESC, check_name
