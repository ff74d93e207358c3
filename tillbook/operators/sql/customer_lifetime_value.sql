SELECT customer_id, min(invoice_month) AS first_order_month, max(invoice_month) AS last_order_month,
       count(DISTINCT invoice_no) AS order_count, sum(amount)::DOUBLE AS total_revenue,
       total_revenue / count(DISTINCT (invoice_no, invoice_month)) AS avg_order_value
FROM {{history_lines}}
GROUP BY customer_id
