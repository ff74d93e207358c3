SELECT invoice_timestamp::DATE AS invoice_date, country, count(*) AS line_count, sum(amount)::DOUBLE AS revenue,
       count(*) FILTER (late) AS late_lines, coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_revenue
FROM (SELECT *, sent_at::DATE > invoice_timestamp::DATE AS late FROM {{feed_lines}})
GROUP BY invoice_date, country
