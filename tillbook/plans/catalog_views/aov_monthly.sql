SELECT invoice_month, money_sum(order_revenue) / count(*) AS aov
FROM {database}.order_revenue
GROUP BY invoice_month
ORDER BY invoice_month
