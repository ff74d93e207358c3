SELECT filter_id, count(customer_id) AS customer_count,
       (quantile_disc(total_revenue, 0.5) - quantile_disc(-total_revenue, 0.5)) / 2 AS median_clv
FROM report_filters
LEFT JOIN {{filtered_clv}} USING (filter_id)
GROUP BY filter_id
