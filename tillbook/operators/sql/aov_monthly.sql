SELECT invoice_month, sum(amount)::DOUBLE / count(DISTINCT (invoice_no, customer_id)) AS aov
FROM {{history_lines}}
GROUP BY ALL
