SELECT * EXCLUDE (message_id, sent_at)
FROM {{feed_sales}}
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
