SELECT last_day(invoice_timestamp) AS invoice_month,
       coalesce(sum(amount) FILTER (sold AND customer_number IS NOT NULL), 0)::DOUBLE AS reported_revenue,
       coalesce(sum(amount) FILTER (sold AND customer_number IS NULL), 0)::DOUBLE AS anonymous_revenue,
       coalesce(sum(amount) FILTER (cancelled), 0)::DOUBLE AS cancelled_value,
       reported_revenue + anonymous_revenue - cancelled_value AS net_revenue
FROM {{priced_export}}
GROUP BY invoice_month
