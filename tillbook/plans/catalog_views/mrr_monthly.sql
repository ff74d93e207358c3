SELECT invoice_month, money_sum(line_revenue) AS mrr
FROM {database}.fct_transactions
GROUP BY invoice_month
ORDER BY invoice_month
