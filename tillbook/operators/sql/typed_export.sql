-- Every line of the export, verbatim in `source` and with each value typed.
WITH stripped AS (
    SELECT raw AS source, trim(COLUMNS(raw.*), {{white_space}})
    FROM raw_invoice_lines AS raw
), numbers AS (
    SELECT source, invoiceno, stockcode, description, invoicedate, country,
           try_cast(regexp_extract(
               COLUMNS(['quantity', 'unitprice', 'customerid']), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE)
    FROM stripped
)
SELECT source,
       coalesce(invoiceno, 'nan') AS invoice_no,
       coalesce(stockcode, 'nan') AS stock_code,
       coalesce(description, 'nan') AS description,
       CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
       CASE
           WHEN regexp_full_match(invoicedate, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?')
               THEN try_strptime(replace(invoicedate, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
           WHEN regexp_full_match(invoicedate, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
               THEN try_strptime(invoicedate, '%m/%d/%Y %H:%M')
       END AS invoice_timestamp,
       CASE WHEN isfinite(unitprice) THEN unitprice END AS unit_price,
       CASE WHEN isfinite(customerid) THEN customerid END AS customer_number,
       coalesce(country, 'nan') AS country
FROM numbers
