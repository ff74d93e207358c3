WITH orders AS (
    SELECT invoice_month, sum(amount) AS total,
           row_number() OVER (PARTITION BY invoice_month ORDER BY sum(amount) DESC)
               > count(*) OVER (PARTITION BY invoice_month) // 100 AS kept
    FROM {{history_lines}}
    GROUP BY invoice_no, invoice_month, customer_id
)
SELECT invoice_month, count(*) AS order_count, sum(total)::DOUBLE / count(*) AS aov,
       quantile_cont(total::DOUBLE, 0.5) AS median_value,
       quantile_cont(total::DOUBLE, 0.9) AS p90_value,
       quantile_cont(total::DOUBLE, 0.99) AS p99_value,
       (sum(total) FILTER (kept))::DOUBLE / count(*) FILTER (kept) AS trimmed_aov
FROM orders
GROUP BY invoice_month
