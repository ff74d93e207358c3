SELECT invoice_month, sum(was)::DOUBLE AS revenue_before, sum(became)::DOUBLE AS revenue_after,
       round(sum(became) - sum(was), 4)::DOUBLE AS change
FROM (
    SELECT invoice_month, amount AS was, 0 AS became FROM {{history_lines}}
    UNION ALL
    SELECT invoice_month, 0, line_revenue::DECIMAL(28, 8) FROM {{merge_invoice_corrections}}
)
GROUP BY invoice_month
HAVING change <> 0
