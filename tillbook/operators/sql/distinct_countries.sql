SELECT country, (row_number() OVER (ORDER BY country NULLS LAST))::INTEGER AS position
FROM transaction_history
GROUP BY country
