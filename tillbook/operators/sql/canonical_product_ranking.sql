WITH wordings AS (
    SELECT stock_code, description AS wording, count(*) AS lines
    FROM transaction_history
    WHERE description NOT IN ('', 'nan')
    GROUP BY ALL
), codes AS (
    SELECT stock_code, sum(amount) AS total FROM {{history_lines}} GROUP BY ALL
)
SELECT stock_code, first(wording ORDER BY lines DESC, wording) AS description, count(wording) AS description_count,
       total::DOUBLE AS total_revenue, rank() OVER (ORDER BY round(total, 4) DESC) AS revenue_rank
FROM codes
LEFT JOIN wordings USING (stock_code)
GROUP BY stock_code, total
