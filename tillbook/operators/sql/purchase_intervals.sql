WITH gaps AS (
    SELECT customer_id, day, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS gap
    FROM (SELECT DISTINCT customer_id, invoice_timestamp::DATE AS day FROM transaction_history)
)
SELECT customer_id, count(*) AS purchase_days, arg_min(gap, day) FILTER (gap IS NOT NULL) AS first_gap_days,
       max(gap) AS max_gap_days, sum(gap)::DOUBLE / count(gap) AS mean_gap_days, median(gap) AS median_gap_days
FROM gaps
GROUP BY customer_id
