SELECT stock_code, sum(amount)::DOUBLE AS revenue_estimate, (sum(sum(amount)) OVER ())::DOUBLE AS overall_revenue
FROM {{history_lines}}
GROUP BY stock_code
QUALIFY sum(amount) >= 0.002 * sum(sum(amount)) OVER ()
