SELECT stock_code,
       coalesce(sum(amount) FILTER (sold), 0)::DOUBLE AS sold_value,
       coalesce(sum(amount) FILTER (cancelled), 0)::DOUBLE AS cancelled_value,
       cancelled_value / nullif(sold_value, 0) AS cancellation_rate
FROM {{priced_export}}
WHERE sold OR cancelled
GROUP BY stock_code
