WITH customers AS (
    SELECT sum(amount) AS spend,
           1 + 10 * (row_number() OVER (ORDER BY round(sum(amount), 4) DESC, customer_id) - 1) // count(*) OVER ()
               AS tenth
    FROM {{history_lines}}
    GROUP BY customer_id
)
SELECT tenth::INTEGER AS decile, count(*) AS customer_count, sum(spend)::DOUBLE AS revenue,
       sum(spend)::DOUBLE / (sum(sum(spend)) OVER ())::DOUBLE AS revenue_share,
       min(spend)::DOUBLE AS min_clv, max(spend)::DOUBLE AS max_clv
FROM customers
GROUP BY tenth
