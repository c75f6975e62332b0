WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', order_ts)) AS DATE) AS month
    FROM purchase_orders WHERE status = 'completed'
), firsts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1
), counts AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since, COUNT(*) AS customers
    FROM active a JOIN firsts f ON f.customer_id IS NOT DISTINCT FROM a.customer_id
    GROUP BY 1, 2
)
SELECT c.*, c.customers / (SELECT s.customers FROM counts s WHERE s.cohort_month = c.cohort_month AND s.months_since = 0)::DOUBLE AS share
FROM counts c
