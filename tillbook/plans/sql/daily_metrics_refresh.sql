-- The metric statements read transaction_history, so the cleaned export takes that name here.
WITH transaction_history AS {{clean_transactions}}
SELECT invoice_month, mrr, active_customers, aov, retention_rate
FROM {{mrr_monthly}}
JOIN {{customer_monthly_active}} USING (invoice_month)
JOIN {{aov_monthly}} USING (invoice_month)
LEFT JOIN {{customer_retention_monthly}} USING (invoice_month)
