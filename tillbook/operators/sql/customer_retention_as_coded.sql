SELECT *
FROM {{customer_retention_monthly}}
WHERE customers_retained > 0
  AND (invoice_month - INTERVAL 1 MONTH)::DATE IN (SELECT invoice_month FROM transaction_history)
