WITH sales AS (
    SELECT stock_code, invoice_month, sum(quantity) AS units, sum(amount)::DOUBLE AS takings
    FROM {{history_lines}}
    GROUP BY ALL
), codes AS (
    SELECT invoice_month, coalesce(earlier.takings, 0) AS was, coalesce(later.takings, 0) AS became,
           coalesce(earlier.units > 0 AND later.units > 0, false) AS continued,
           was * (later.units / nullif(earlier.units, 0)) AS at_earlier_price
    FROM sales AS later
    FULL JOIN (
        SELECT * REPLACE (last_day(invoice_month + INTERVAL 1 YEAR) AS invoice_month) FROM sales
    ) AS earlier USING (stock_code, invoice_month)
)
SELECT invoice_month,
       sum(was::DECIMAL(28, 8))::DOUBLE AS revenue_year_before,
       sum(if(continued, became - at_earlier_price, 0)::DECIMAL(28, 10))::DOUBLE AS price_effect,
       sum(if(continued, at_earlier_price - was, 0)::DECIMAL(28, 10))::DOUBLE AS volume_effect,
       sum(if(continued, 0, became - was)::DECIMAL(28, 8))::DOUBLE AS range_effect,
       sum(became::DECIMAL(28, 8))::DOUBLE AS revenue
FROM codes
WHERE invoice_month IN (SELECT invoice_month FROM sales)
  AND last_day(invoice_month - INTERVAL 1 YEAR) IN (SELECT invoice_month FROM sales)
GROUP BY invoice_month
