WITH RECURSIVE everything AS {{order_contents}}, contents AS (
    SELECT *, (SELECT max(order_id) FROM everything) AS all_orders FROM everything WHERE stock_code <> 'nan'
), occurrences(order_id, stock_codes, all_orders) AS (
    SELECT order_id, [stock_code], all_orders FROM contents
    UNION ALL
    SELECT contents.order_id, list_append(stock_codes, stock_code), contents.all_orders
    FROM occurrences
    JOIN contents ON contents.order_id = occurrences.order_id AND stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= greatest(20, 0.002 * contents.all_orders)
)
SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, count(*) AS order_count, count(*) / all_orders AS support
FROM occurrences
WHERE len(stock_codes) > 1
GROUP BY stock_codes, all_orders
