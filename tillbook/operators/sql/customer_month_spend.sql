SELECT customer_id, invoice_month, sum(amount) AS spend,
       last_day(invoice_month - INTERVAL 1 MONTH) AS previous_month,
       min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month
FROM {{history_lines}}
GROUP BY customer_id, invoice_month
