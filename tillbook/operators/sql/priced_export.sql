-- The export's lines that have a time, a quantity and a positive price.
SELECT *, left(invoice_no, 1) IN ('C', 'c') AS cancelled, NOT cancelled AND quantity > 0 AS sold,
       (abs(quantity) * unit_price)::DECIMAL(28, 8) AS amount
FROM {{typed_export}}
WHERE invoice_timestamp IS NOT NULL AND quantity IS NOT NULL AND unit_price > 0
