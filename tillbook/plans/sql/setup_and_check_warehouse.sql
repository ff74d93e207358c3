-- The metric statements read transaction_history, so the cleaned export takes that name here.
WITH transaction_history AS {{clean_transactions}}
SELECT 'raw_transactions' AS relation_name, 'table' AS kind, 8 AS column_count, count(*) AS row_count
FROM raw_invoice_lines
UNION ALL
SELECT 'fct_transactions', 'table', 10, count(*) FROM transaction_history
UNION ALL
SELECT view_name, 'view', column_count, row_count
FROM {{publish_metric_views}}
JOIN (
    VALUES ('order_revenue', 4), ('mrr_monthly', 2), ('customer_monthly_active', 2), ('customer_retention_monthly', 4),
           ('aov_overall', 1), ('aov_monthly', 2), ('customer_lifetime_value', 6), ('top_products_by_revenue', 4),
           ('revenue_by_country_monthly', 3)
) AS widths(view_name, column_count) USING (view_name)
