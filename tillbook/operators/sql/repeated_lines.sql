WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line) > 1 AS surplus FROM {{history_lines}} AS line
)
SELECT invoice_no, invoice_month, customer_id, count(*) AS line_count, count(*) FILTER (surplus) AS surplus_lines,
       sum(amount)::DOUBLE AS order_revenue, (sum(amount) FILTER (surplus))::DOUBLE AS surplus_revenue
FROM numbered
GROUP BY invoice_no, invoice_month, customer_id
HAVING bool_or(surplus)
