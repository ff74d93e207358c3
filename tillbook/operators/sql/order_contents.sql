-- The distinct stock codes of each order, under a running number for the order.
SELECT DISTINCT dense_rank() OVER (ORDER BY invoice_no, invoice_month, customer_id) AS order_id, stock_code
FROM transaction_history
