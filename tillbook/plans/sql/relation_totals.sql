-- The rows and control totals of the fact table and its nine views.
SELECT 'fct_transactions' AS relation_name, count(*) AS row_count, sum(amount)::DOUBLE AS control_total
FROM {{history_lines}}
UNION ALL
FROM {{publish_metric_views}}
