-- The latest row of each line id counts when it breaks no validation rule;
-- rows tied on received_at are ordered by their columns, NULL lowest.
WITH classified AS (
    SELECT s.*,
           (s.quantity > 0 AND s.unit_price >= 0 AND s.line_amount >= 0
            AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
            AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
            AND EXISTS (SELECT 1 FROM stores t WHERE t.store_id = s.store_id)) AS ok
    FROM staged_sales s
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY order_line_id
        ORDER BY received_at DESC, order_id DESC NULLS LAST, sale_ts DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price DESC NULLS LAST, line_amount DESC NULLS LAST) AS rn
    FROM classified
)
SELECT store_id,
       timezone('UTC', date_trunc('hour', timezone('UTC', sale_ts))) AS window_start,
       CAST(SUM(line_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM ranked
WHERE rn = 1 AND ok
GROUP BY 1, 2
