WITH customers AS (
    SELECT customer_id,
           (max(max(invoice_timestamp)::DATE) OVER () - max(invoice_timestamp)::DATE)::INTEGER AS recency_days,
           count(DISTINCT invoice_no) AS order_count, sum(amount) AS spend, count(*) OVER () AS everyone
    FROM {{history_lines}}
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, spend::DOUBLE AS total_revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // everyone)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(spend, 4)) - 1) // everyone)::INTEGER AS monetary_score
FROM customers
