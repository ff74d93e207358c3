WITH months AS (
    SELECT invoice_month, previous_month, count(*) AS active_customers, count(*) FILTER (returned) AS customers_retained
    FROM {{activity_with_previous_month}}
    GROUP BY ALL
)
SELECT later.invoice_month, later.active_customers, later.customers_retained,
       coalesce(earlier.active_customers, 0) AS customers_previous
FROM months AS later
LEFT JOIN months AS earlier ON earlier.invoice_month = later.previous_month
