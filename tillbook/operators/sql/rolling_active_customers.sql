WITH spans AS (
    SELECT calendar.invoice_month, customer_id, date_diff('month', bought.invoice_month, calendar.invoice_month) AS age
    FROM {{calendar_months}} AS calendar
    JOIN {{customer_month_spend}} AS bought ON bought.invoice_month <= calendar.invoice_month
)
SELECT invoice_month,
       count(DISTINCT customer_id) FILTER (age < 1) AS active_1m,
       count(DISTINCT customer_id) FILTER (age < 3) AS active_3m,
       count(DISTINCT customer_id) FILTER (age < 12) AS active_12m
FROM spans
GROUP BY invoice_month
