SELECT invoice_month, customers_previous, customers_retained, customers_retained / customers_previous AS retention_rate
FROM {{retention_counts}}
WHERE customers_previous > 0
