SELECT invoice_no, count(DISTINCT (invoice_month, customer_id)) AS order_count,
       count(DISTINCT invoice_month) AS month_count, count(DISTINCT customer_id) AS customer_count,
       min(invoice_timestamp) AS first_timestamp, max(invoice_timestamp) AS last_timestamp,
       sum(amount)::DOUBLE AS revenue
FROM {{history_lines}}
GROUP BY invoice_no
HAVING order_count > 1
