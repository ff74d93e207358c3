SELECT cohort_month, months_since, amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE AS cumulative_revenue,
       cumulative_revenue / cohort_size AS revenue_per_customer
FROM {{cohort_months}}
