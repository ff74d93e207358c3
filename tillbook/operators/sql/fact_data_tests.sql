WITH failures AS (
    SELECT count(*) FILTER (coalesce(invoice_no, '') IN ('', 'nan')) AS invoice_no_present,
           count(*) FILTER (coalesce(stock_code, '') IN ('', 'nan')) AS stock_code_present,
           count(*) FILTER (coalesce(description, '') IN ('', 'nan')) AS description_present,
           count(*) FILTER (coalesce(country, '') IN ('', 'nan')) AS country_present,
           count(*) FILTER (quantity <= 0) AS quantity_positive,
           count(*) FILTER (unit_price <= 0) AS unit_price_positive,
           count(*) FILTER (left(invoice_no, 1) IN ('C', 'c')) AS not_cancelled,
           count(*) FILTER (invoice_month <> last_day(invoice_timestamp)) AS month_matches,
           count(*) FILTER (abs(line_revenue - quantity * unit_price) > 0.0001) AS revenue_matches,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_history)) AS no_repeats
    FROM transaction_history
)
SELECT test_name, failed_rows, failed_rows = 0 AS passed
FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME test_name VALUE failed_rows)
