WITH cancelled AS (
    SELECT invoice_no AS cancel_invoice_no, trunc(customer_number)::BIGINT AS customer_id, stock_code,
           invoice_timestamp AS cancelled_at, abs(quantity) AS cancelled_quantity
    FROM {{typed_export}}
    WHERE left(invoice_no, 1) IN ('C', 'c')
      AND invoice_timestamp IS NOT NULL AND quantity IS NOT NULL AND customer_number IS NOT NULL
), sold AS (
    SELECT customer_id, stock_code, invoice_timestamp AS sold_at, max(invoice_no) AS sale_invoice_no
    FROM {{clean_transactions}}
    WHERE stock_code <> 'nan'
    GROUP BY ALL
)
SELECT cancelled.*, sale_invoice_no, sold_at
FROM cancelled
ASOF LEFT JOIN sold
  ON sold.customer_id = cancelled.customer_id AND sold.stock_code = cancelled.stock_code AND cancelled_at >= sold_at
