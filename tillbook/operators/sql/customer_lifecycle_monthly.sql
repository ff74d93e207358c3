SELECT invoice_month,
       count(spend) AS active_customers,
       count(spend) FILTER (cohort_month = invoice_month) AS new_customers,
       count(spend) FILTER (spend_before IS NOT NULL) AS retained_customers,
       count(spend) FILTER (spend_before IS NULL AND cohort_month < invoice_month) AS reactivated_customers,
       count(spend_before) FILTER (spend IS NULL) AS lapsed_customers
FROM {{customer_month_changes}}
GROUP BY invoice_month
