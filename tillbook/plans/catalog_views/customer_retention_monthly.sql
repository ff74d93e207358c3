WITH activity AS (
    SELECT invoice_month,
           lag(invoice_month) OVER (PARTITION BY customer_id ORDER BY invoice_month)
               = last_day(add_months(invoice_month, -1)) AS returned
    FROM (SELECT DISTINCT invoice_month, customer_id FROM {database}.fct_transactions)
), months AS (
    SELECT invoice_month, count_if(returned) AS customers_retained,
           lag(invoice_month) OVER (ORDER BY invoice_month) AS previous_month,
           lag(count(*)) OVER (ORDER BY invoice_month) AS customers_previous
    FROM activity
    GROUP BY invoice_month
)
SELECT invoice_month, customers_previous, customers_retained, customers_retained / customers_previous AS retention_rate
FROM months
WHERE previous_month = last_day(add_months(invoice_month, -1))
ORDER BY invoice_month
