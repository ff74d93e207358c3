SELECT customer_id, min(invoice_month) AS first_order_month, max(invoice_month) AS last_order_month,
       count(DISTINCT invoice_no) AS order_count,
       money_sum(order_revenue) AS total_revenue,
       money_sum(order_revenue) / count(*) AS avg_order_value
FROM {database}.order_revenue
GROUP BY customer_id
