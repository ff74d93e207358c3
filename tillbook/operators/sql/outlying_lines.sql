SELECT invoice_no, invoice_timestamp, customer_id, stock_code, quantity, unit_price, line_revenue,
       median(quantity::DOUBLE) OVER code AS median_quantity,
       median(unit_price) OVER code AS median_price,
       quantity > 100 * greatest(median_quantity, 1) AS quantity_outlier,
       round(greatest(unit_price, median_price) / least(unit_price, median_price), 6) > 10 AS price_outlier
FROM transaction_history
WHERE stock_code <> 'nan'
WINDOW code AS (PARTITION BY stock_code)
QUALIFY quantity_outlier OR price_outlier
