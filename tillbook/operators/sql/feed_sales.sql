-- The feed's valid messages, once each, with missing text left null.
SELECT DISTINCT message_id, sent_at,
       trim(invoiceno, {{white_space}}) AS invoice_no,
       trim(stockcode, {{white_space}}) AS stock_code,
       trim(line.description, {{white_space}}) AS description,
       round_even(line.quantity, 0)::INTEGER AS quantity,
       invoicedate AS invoice_timestamp,
       last_day(invoicedate) AS invoice_month,
       unitprice AS unit_price,
       line.quantity * unitprice AS line_revenue,
       customerid AS customer_id,
       trim(line.country, {{white_space}}) AS country
FROM invoice_feed AS line
WHERE invoicedate IS NOT NULL AND customerid IS NOT NULL
  AND isfinite(line.quantity) AND line.quantity > 0 AND isfinite(unitprice) AND unitprice > 0
  AND left(coalesce(trim(invoiceno, {{white_space}}), ''), 1) NOT IN ('C', 'c')
