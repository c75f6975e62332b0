-- A fiscal year starts on 1 February: shifted back by a month, its quarters are calendar quarters.
WITH known_customers AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_snapshots
), sales AS (
    SELECT CAST(timezone('UTC', o.order_ts) AS DATE) - INTERVAL 1 MONTH AS shifted, s.region, ol.line_amount,
           CAST(timezone('UTC', o.order_ts) AS DATE) AS day
    FROM purchase_orders o JOIN order_lines ol ON ol.order_id = o.order_id JOIN stores s ON s.store_id = o.store_id
    WHERE o.status = 'completed' AND ol.product_id IN (SELECT product_id FROM products)
      AND o.customer_id IN (SELECT customer_id FROM known_customers)
), quarters AS (
    SELECT CAST(year(date_trunc('month', day) - INTERVAL 1 MONTH) AS INTEGER) AS fiscal_year,
           CAST(quarter(date_trunc('month', day) - INTERVAL 1 MONTH) AS INTEGER) AS fiscal_quarter, region,
           SUM(CAST(line_amount * 100 AS HUGEINT)) AS cents
    FROM sales GROUP BY 1, 2, 3
)
SELECT q.fiscal_year, q.fiscal_quarter, q.region,
       CAST(CAST(q.cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(b.cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue_year_before,
       CASE WHEN b.cents IS NULL OR b.cents = 0 THEN NULL
            ELSE CAST(CAST(sign((q.cents - b.cents) * b.cents)
                           * ((2 * abs(1000 * (q.cents - b.cents)) + abs(b.cents)) // (2 * abs(b.cents)))
                      AS DECIMAL(38,1)) * 0.1 AS DECIMAL(38,1)) END AS growth_pct
FROM quarters q LEFT JOIN quarters b
  ON b.fiscal_year = q.fiscal_year - 1 AND b.fiscal_quarter = q.fiscal_quarter AND b.region = q.region
