SELECT * REPLACE (
    coalesce(invoice_no, 'nan') AS invoice_no,
    coalesce(stock_code, 'nan') AS stock_code,
    coalesce(description, 'nan') AS description,
    coalesce(country, 'nan') AS country
)
FROM {{feed_sales}}
