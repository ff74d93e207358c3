SELECT invoice_month, count(DISTINCT customer_id) AS active_customers
FROM {database}.fct_transactions
GROUP BY invoice_month
