SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention_rate
FROM {{cohort_months}}
