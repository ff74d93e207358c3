SELECT invoice_month, country,
       (row_number() OVER (market ORDER BY round(sum(amount), 4) DESC, stock_code, description NULLS LAST))::INTEGER
           AS position,
       stock_code, description, sum(amount)::DOUBLE AS total_revenue,
       sum(amount)::DOUBLE / (sum(sum(amount)) OVER market)::DOUBLE AS revenue_share
FROM {{history_lines}}
GROUP BY invoice_month, country, stock_code, description
WINDOW market AS (PARTITION BY invoice_month, country)
QUALIFY position <= 10
