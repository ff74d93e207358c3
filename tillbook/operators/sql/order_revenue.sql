SELECT invoice_no, invoice_month, customer_id, sum(amount)::DOUBLE AS order_revenue
FROM {{history_lines}}
GROUP BY ALL
