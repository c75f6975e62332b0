WITH baskets AS (
    SELECT DISTINCT ol.order_id, ol.product_id
    FROM order_lines ol JOIN purchase_orders o ON o.order_id = ol.order_id
    WHERE o.status = 'completed'
), single AS (
    SELECT product_id, COUNT(*) AS n FROM baskets WHERE product_id IS NOT NULL GROUP BY 1
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.together AS baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       p.together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN single a ON a.product_id = p.product_a JOIN single b ON b.product_id = p.product_b
