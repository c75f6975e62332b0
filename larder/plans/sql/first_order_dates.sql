SELECT 'customer' AS entity, c.customer_id AS id,
       (SELECT MIN(CAST(timezone('UTC', o.order_ts) AS DATE)) FROM purchase_orders o
         WHERE o.customer_id = c.customer_id) AS first_order_date
FROM customers c
UNION ALL
SELECT 'product', p.product_id,
       (SELECT MIN(CAST(timezone('UTC', o.order_ts) AS DATE))
          FROM purchase_orders o JOIN order_lines ol ON ol.order_id = o.order_id
         WHERE ol.product_id = p.product_id)
FROM products p
