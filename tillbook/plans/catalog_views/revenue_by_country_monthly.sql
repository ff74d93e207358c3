SELECT invoice_month, country, money_sum(line_revenue) AS revenue
FROM {database}.fct_transactions
GROUP BY invoice_month, country
ORDER BY invoice_month, round(revenue, 4) DESC, country NULLS LAST
