-- Every typed line of the export with the first cleaning rule that it breaks.
SELECT *,
       CASE
           WHEN invoice_timestamp IS NULL THEN 'bad_date'
           WHEN quantity IS NULL THEN 'bad_quantity'
           WHEN unit_price IS NULL THEN 'bad_price'
           WHEN customer_number IS NULL THEN 'no_customer'
           WHEN left(invoice_no, 1) IN ('C', 'c') THEN 'cancellation'
           WHEN quantity <= 0 THEN 'non_positive_quantity'
           WHEN unit_price <= 0 THEN 'non_positive_price'
       END AS reason
FROM {{typed_export}}
