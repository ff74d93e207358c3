SELECT invoice_month, sum(amount)::DOUBLE AS mrr, count(DISTINCT (invoice_no, customer_id)) AS order_count,
       mrr / order_count AS aov
FROM {{feed_lines}}
GROUP BY invoice_month
