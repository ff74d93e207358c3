SELECT *
FROM transaction_history
WHERE invoice_timestamp >= '2023-02-01' AND invoice_timestamp < '2023-12-01'
  AND country IN ('Kaldria', 'Ostrevia', 'Île d''Ormay')
