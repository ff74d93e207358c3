WITH common AS (
    SELECT 'retention' AS section, row_number() OVER (ORDER BY invoice_month) AS place,
           strftime(invoice_month, '%Y-%m') AS label, retention_rate AS value
    FROM {{customer_retention_monthly}}
    UNION ALL
    SELECT 'month_choices', unnest([1, 2]), strftime(unnest([min_month, max_month]), '%Y-%m'), NULL
    FROM {{month_bounds}}
    UNION ALL
    SELECT 'country_choices', position, country, NULL FROM {{distinct_countries}}
), sections AS (
    SELECT filter_id, 'kpi' AS section, unnest(range(1, 6)) AS place,
           unnest(['current_mrr', 'current_retention', 'aov', 'median_clv', 'top_product_revenue']) AS label,
           unnest([current_mrr, current_retention, aov, median_clv, top_product_revenue]) AS value
    FROM {{kpi_summary}}
    UNION ALL
    SELECT filter_id, 'mrr', row_number() OVER (PARTITION BY filter_id ORDER BY invoice_month),
           strftime(invoice_month, '%Y-%m'), mrr
    FROM {{filtered_mrr}}
    UNION ALL
    SELECT filter_id, 'top_products',
           row_number() OVER (
               PARTITION BY filter_id ORDER BY round(total_revenue, 4) DESC, stock_code, description NULLS LAST
           ),
           label, total_revenue
    FROM {{filtered_top_products}}
    UNION ALL
    SELECT filter_id, 'country',
           row_number() OVER (PARTITION BY filter_id ORDER BY round(revenue, 4) DESC, country NULLS LAST),
           country, revenue
    FROM {{filtered_revenue_by_country}}
    UNION ALL
    SELECT filter_id, common.* FROM report_filters, common
)
SELECT filter_id, section, place::INTEGER AS position, label, value FROM sections
