SELECT min(invoice_month) AS min_month, max(invoice_month) AS max_month,
       date_trunc('month', min_month)::DATE AS range_start, date_trunc('month', max_month)::DATE AS range_end
FROM transaction_history
