-- The metric statements read transaction_history, so the cleaned feed takes that name here.
WITH transaction_history AS {{clean_messages}}
SELECT invoice_month, active_customers, customers_previous, customers_retained,
       customers_retained / nullif(customers_previous, 0) AS retention_rate
FROM {{retention_counts}}
