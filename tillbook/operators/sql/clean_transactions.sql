SELECT invoice_no, stock_code, description,
       round_even(line.quantity, 0)::INTEGER AS quantity,
       invoice_timestamp,
       last_day(invoice_timestamp) AS invoice_month,
       unit_price,
       line.quantity * unit_price AS line_revenue,
       trunc(customer_number)::BIGINT AS customer_id,
       country
FROM {{judged_export}} AS line
WHERE reason IS NULL
