SELECT invoice_month,
       (row_number() OVER (
           PARTITION BY invoice_month ORDER BY round(sum(amount), 4) DESC, stock_code, description
       ))::INTEGER AS position,
       stock_code, description, sum(amount)::DOUBLE AS total_revenue
FROM {{feed_lines}}
GROUP BY invoice_month, stock_code, description
QUALIFY position <= 10
