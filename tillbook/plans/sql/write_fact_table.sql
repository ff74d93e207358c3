SELECT invoice_month, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS revenue,
       min(invoice_timestamp) AS first_timestamp, max(invoice_timestamp) AS last_timestamp,
       count(*) FILTER (description IS NULL OR country IS NULL) AS null_text_lines
FROM {{history_lines}}
GROUP BY invoice_month
