SELECT c.customer_id, c.full_name, c.signup_date
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customer_id = c.customer_id)
ORDER BY c.signup_date
