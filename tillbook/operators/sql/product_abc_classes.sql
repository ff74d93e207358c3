WITH ranked AS (
    SELECT stock_code, total, row_number() OVER best_first AS position, sum(total) OVER best_first AS so_far,
           sum(total) OVER () AS overall
    FROM (SELECT stock_code, sum(amount) AS total FROM {{history_lines}} GROUP BY ALL)
    WINDOW best_first AS (ORDER BY round(total, 4) DESC, stock_code)
)
SELECT stock_code, total::DOUBLE AS total_revenue, position, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - total < 0.8 * overall THEN 'A' WHEN so_far - total < 0.95 * overall THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
