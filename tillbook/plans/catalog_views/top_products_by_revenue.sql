WITH products AS (
    SELECT stock_code, description, money_sum(line_revenue) AS total_revenue
    FROM {database}.fct_transactions
    GROUP BY stock_code, description
), amounts AS (
    -- Ranks come from counts in narrow bands of magnitude, so that no task sorts all products.
    SELECT amount, floor(log1p(amount) * 1000) AS band, count(*) AS tied
    FROM (SELECT round(total_revenue, 4) AS amount FROM products)
    GROUP BY amount
), bands AS (
    SELECT band, sum(sum(tied)) OVER (ORDER BY band DESC) - sum(tied) AS in_higher_bands FROM amounts GROUP BY band
), ranks AS (
    SELECT amount, 1 + in_higher_bands + sum(tied) OVER (PARTITION BY band ORDER BY amount DESC) - tied AS revenue_rank
    FROM amounts JOIN bands USING (band)
)
SELECT stock_code, description, total_revenue, revenue_rank
FROM products JOIN ranks ON round(total_revenue, 4) <=> amount
ORDER BY revenue_rank, stock_code, description NULLS LAST
