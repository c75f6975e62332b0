SELECT customer_id, full_name, COALESCE(email, '(no email on file)') AS contact
FROM customers
