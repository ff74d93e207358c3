SELECT sent_at::DATE AS sent_date,
       count(DISTINCT message_id) AS message_count,
       count(*) - count(DISTINCT message_id) AS redeliveries,
       count(DISTINCT message_id) FILTER (sent_at::DATE > invoicedate::DATE) AS late_messages,
       count(DISTINCT message_id) FILTER (invoicedate > sent_at) AS future_dated_messages,
       max(sent_at::DATE - invoicedate::DATE)::INTEGER AS max_delay_days
FROM invoice_feed
GROUP BY sent_date
