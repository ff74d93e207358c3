WITH activity AS (SELECT DISTINCT country, invoice_month, customer_id FROM transaction_history)
SELECT market.country, market.invoice_month, count(*) AS customers_previous,
       count(later.customer_id) AS customers_retained, count(later.customer_id) / count(*) AS retention_rate
FROM (SELECT DISTINCT country, invoice_month FROM activity) AS market
JOIN activity AS earlier
  ON earlier.country IS NOT DISTINCT FROM market.country
 AND earlier.invoice_month = last_day(market.invoice_month - INTERVAL 1 MONTH)
LEFT JOIN activity AS later
  ON later.country IS NOT DISTINCT FROM market.country
 AND later.invoice_month = market.invoice_month
 AND later.customer_id = earlier.customer_id
GROUP BY market.country, market.invoice_month
