-- Every month from the history's first through its last.
SELECT last_day(unnest(generate_series(
    date_trunc('month', min(invoice_month)), date_trunc('month', max(invoice_month)), INTERVAL 1 MONTH
))) AS invoice_month
FROM transaction_history
