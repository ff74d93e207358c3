SELECT filter_id,
       coalesce(format('£{:,}', round_even(round(current_mrr, 6), 0)::BIGINT), 'N/A') AS current_mrr,
       coalesce(format('{:.1f}%', round_even(round(current_retention * 1000, 5), 0) / 10), 'N/A') AS current_retention,
       coalesce(format('£{:,}.{:02d}', aov_pence // 100, aov_pence % 100), 'N/A') AS aov,
       coalesce(format('£{:,}', round_even(round(median_clv, 6), 0)::BIGINT), 'N/A') AS median_clv,
       coalesce(format('£{:,}', round_even(round(top_product_revenue, 6), 0)::BIGINT), 'N/A') AS top_product_revenue
FROM (SELECT *, round_even(round(aov * 100, 4), 0)::BIGINT AS aov_pence FROM {{kpi_summary}})
