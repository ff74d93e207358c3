WITH series AS (
    SELECT invoice_month, coalesce(sum(amount), 0) AS total, total::DOUBLE AS mrr
    FROM {{calendar_months}}
    LEFT JOIN {{history_lines}} USING (invoice_month)
    GROUP BY invoice_month
)
SELECT invoice_month, mrr,
       mrr / nullif(lag(mrr, 1) OVER months, 0) AS mom_ratio,
       mrr / nullif(lag(mrr, 12) OVER months, 0) AS yoy_ratio,
       (mrr + lag(mrr, 1) OVER months + lag(mrr, 2) OVER months) / 3 AS moving_avg_3m,
       (sum(total) OVER (PARTITION BY year(invoice_month) ORDER BY invoice_month))::DOUBLE AS year_to_date
FROM series
WINDOW months AS (ORDER BY invoice_month)
