SELECT ['month_country', 'month', 'country', 'total'][1 + grouping(invoice_month, country)] AS level,
       invoice_month, country, sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS invoice_count,
       count(DISTINCT customer_id) AS customer_count, revenue / invoice_count AS aov
FROM {{history_lines}}
GROUP BY CUBE (invoice_month, country)
HAVING count(*) > 0
