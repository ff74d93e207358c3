SELECT 'order_revenue' AS view_name, count(*) AS row_count, sum(order_revenue::DECIMAL(28, 8))::DOUBLE AS control_total
FROM {{order_revenue}}
UNION ALL
SELECT 'mrr_monthly', count(*), sum(mrr::DECIMAL(28, 8))::DOUBLE FROM {{mrr_monthly}}
UNION ALL
SELECT 'customer_monthly_active', count(*), sum(active_customers)::DOUBLE FROM {{customer_monthly_active}}
UNION ALL
SELECT 'customer_retention_monthly', count(*), sum(retention_rate::DECIMAL(28, 10))::DOUBLE
FROM {{customer_retention_monthly}}
UNION ALL
SELECT 'aov_overall', count(*), sum(aov::DECIMAL(28, 10))::DOUBLE FROM {{aov_overall}}
UNION ALL
SELECT 'aov_monthly', count(*), sum(aov::DECIMAL(28, 10))::DOUBLE FROM {{aov_monthly}}
UNION ALL
SELECT 'customer_lifetime_value', count(*), sum(total_revenue::DECIMAL(28, 8))::DOUBLE FROM {{customer_lifetime_value}}
UNION ALL
SELECT 'top_products_by_revenue', count(*), sum(total_revenue::DECIMAL(28, 8))::DOUBLE FROM {{top_products_by_revenue}}
UNION ALL
SELECT 'revenue_by_country_monthly', count(*), sum(revenue::DECIMAL(28, 8))::DOUBLE FROM {{revenue_by_country_monthly}}
