-- Every cohort in every month of its life.
WITH activity AS {{customer_month_spend}}
SELECT cohort_month, date_diff('month', cohort_month, invoice_month)::INTEGER AS months_since, cohort_size,
       count(customer_id) AS active_customers, coalesce(sum(spend), 0) AS amount
FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL)
JOIN {{calendar_months}} ON invoice_month >= cohort_month
LEFT JOIN activity USING (cohort_month, invoice_month)
GROUP BY ALL
