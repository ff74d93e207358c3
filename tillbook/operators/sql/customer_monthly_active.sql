SELECT invoice_month, count(*) AS active_customers FROM {{customer_month_spend}} GROUP BY ALL
