SELECT stock_code, description, sum(amount)::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY round(sum(amount), 4) DESC) AS revenue_rank
FROM {{history_lines}}
GROUP BY stock_code, description
