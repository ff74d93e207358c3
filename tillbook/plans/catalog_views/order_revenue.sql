SELECT invoice_no, invoice_month, customer_id, money_sum(line_revenue) AS order_revenue
FROM {database}.fct_transactions
GROUP BY invoice_no, invoice_month, customer_id
