SELECT filter_id, stock_code, description, sum(amount)::DOUBLE AS total_revenue,
       stock_code || ' - ' || left(description, 20) AS label
FROM {{selected_lines}}
GROUP BY filter_id, stock_code, description
QUALIFY row_number() OVER (
    PARTITION BY filter_id ORDER BY round(sum(amount), 4) DESC, stock_code, description NULLS LAST
) <= 10
