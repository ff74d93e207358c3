WITH everything AS {{order_contents}}, contents AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS orders FROM everything WHERE stock_code <> 'nan'
)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS order_count,
       count(*) / a.orders AS confidence_a, count(*) / b.orders AS confidence_b,
       count(*) / a.orders * (SELECT max(order_id) FROM everything) / b.orders AS lift
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.orders, b.orders
HAVING count(*) >= 10
