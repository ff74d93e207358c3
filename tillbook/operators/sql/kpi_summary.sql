SELECT filter_id, current_mrr,
       (SELECT arg_max(retention_rate, invoice_month) FROM {{customer_retention_monthly}}) AS current_retention,
       aov, median_clv, top_product_revenue
FROM {{filtered_aov}}
JOIN {{median_clv}} USING (filter_id)
LEFT JOIN (
    SELECT filter_id, arg_max(mrr, invoice_month) AS current_mrr FROM {{filtered_mrr}} GROUP BY ALL
) USING (filter_id)
LEFT JOIN (
    SELECT filter_id, max(total_revenue) AS top_product_revenue FROM {{filtered_top_products}} GROUP BY ALL
) USING (filter_id)
