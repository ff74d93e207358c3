-- For every calendar month, each customer who bought in it or in the month before, with their spend in both.
WITH activity AS {{customer_month_spend}}
SELECT invoice_month, cohort_month, round(spend, 4) AS spend, round(spend_before, 4) AS spend_before
FROM {{calendar_months}}
LEFT JOIN (
    activity
    FULL JOIN (
        SELECT customer_id, last_day(invoice_month + 1) AS invoice_month, spend AS spend_before FROM activity
    ) USING (customer_id, invoice_month)
) USING (invoice_month)
