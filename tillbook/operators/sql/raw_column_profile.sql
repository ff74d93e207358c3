WITH cells AS (
    SELECT unnest([
        {column_name: 'invoiceno', value: source.invoiceno, readable: true},
        {column_name: 'stockcode', value: source.stockcode, readable: true},
        {column_name: 'description', value: source.description, readable: true},
        {column_name: 'quantity', value: source.quantity, readable: quantity IS NOT NULL},
        {column_name: 'invoicedate', value: source.invoicedate, readable: invoice_timestamp IS NOT NULL},
        {column_name: 'unitprice', value: source.unitprice, readable: unit_price IS NOT NULL},
        {column_name: 'customerid', value: source.customerid, readable: customer_number IS NOT NULL},
        {column_name: 'country', value: source.country, readable: true}
    ], recursive := true)
    FROM {{typed_export}}
)
SELECT column_name,
       count(readable) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (stripped = '') AS blank_rows,
       count(*) FILTER (stripped <> value) AS padded_rows,
       count(value) FILTER (NOT readable) AS unreadable_rows,
       count(DISTINCT stripped) AS distinct_values,
       max(length(value))::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE raw_invoice_lines))
LEFT JOIN (SELECT *, trim(value, {{white_space}}) AS stripped FROM cells) USING (column_name)
GROUP BY column_name
