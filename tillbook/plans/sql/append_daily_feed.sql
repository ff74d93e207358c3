SELECT invoice_month, count(*) AS line_count, count(message_id) AS added_lines, sum(amount)::DOUBLE AS revenue
FROM (FROM {{history_lines}} UNION ALL BY NAME FROM {{feed_lines}})
GROUP BY invoice_month
