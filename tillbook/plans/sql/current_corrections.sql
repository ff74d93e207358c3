-- The lines of each restated invoice's latest version, and whether they are valid.
SELECT trim(invoiceno, {{white_space}}) AS invoice_no,
       coalesce(trim(stockcode, {{white_space}}), 'nan') AS stock_code,
       coalesce(trim(line.description, {{white_space}}), 'nan') AS description,
       try_cast(round_even(line.quantity, 0) AS INTEGER) AS quantity,
       invoicedate AS invoice_timestamp,
       last_day(invoicedate) AS invoice_month,
       unitprice AS unit_price,
       line.quantity * unitprice AS line_revenue,
       customerid AS customer_id,
       coalesce(trim(line.country, {{white_space}}), 'nan') AS country,
       invoicedate IS NOT NULL AND customerid IS NOT NULL
           AND isfinite(line.quantity) AND line.quantity > 0 AND isfinite(unitprice) AND unitprice > 0
           AND left(trim(invoiceno, {{white_space}}), 1) NOT IN ('C', 'c') AS valid
FROM invoice_corrections AS line
WHERE trim(invoiceno, {{white_space}}) NOT IN ('', 'nan')
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY trim(invoiceno, {{white_space}}))
