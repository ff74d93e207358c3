WITH usual AS (
    SELECT stock_code, invoice_month, unit_price
    FROM transaction_history
    WHERE stock_code <> 'nan'
    GROUP BY stock_code, invoice_month, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, invoice_month ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_month)
              - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY invoice_month) AS run
    FROM usual
), periods AS (
    SELECT stock_code, unit_price, date_trunc('month', min(invoice_month))::DATE AS valid_from,
           count(*)::INTEGER AS selling_months
    FROM runs
    GROUP BY stock_code, unit_price, run
)
SELECT stock_code, valid_from, lead(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) - 1 AS valid_to,
       unit_price, selling_months
FROM periods
