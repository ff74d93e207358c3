WITH RECURSIVE codes AS (
    SELECT stock_code, sum(amount) AS total FROM {{history_lines}} WHERE stock_code <> 'nan' GROUP BY ALL
), wordings AS (
    SELECT DISTINCT stock_code, description
    FROM transaction_history
    WHERE stock_code <> 'nan' AND description NOT IN ('', 'nan')
), reachable(stock_code, reached) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT reachable.stock_code, neighbour.stock_code
    FROM reachable
    JOIN wordings AS own ON own.stock_code = reached
    JOIN wordings AS neighbour USING (description)
)
SELECT stock_code, group_code, count(*) OVER same_group AS group_size,
       (sum(total) OVER same_group)::DOUBLE AS group_revenue
FROM (SELECT stock_code, min(reached) AS group_code FROM reachable GROUP BY ALL)
JOIN codes USING (stock_code)
WINDOW same_group AS (PARTITION BY group_code)
