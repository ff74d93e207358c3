SELECT 1 AS reading, * FROM {{relation_totals}}
UNION ALL
-- The statements of the views read transaction_history, so the refreshed lines take that name here.
SELECT 2, * FROM (WITH transaction_history AS {{clean_transactions}} FROM {{relation_totals}})
UNION ALL
SELECT 2, 'raw_transactions', count(*), NULL FROM raw_invoice_lines
