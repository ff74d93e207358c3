SELECT 'fact' AS table_name, invoice_month, count(*) AS row_count, sum(line_revenue::DECIMAL(28, 8))::DOUBLE AS revenue
FROM {{clean_transactions}}
GROUP BY invoice_month
UNION ALL
SELECT 'raw', NULL, count(*), NULL FROM raw_invoice_lines
