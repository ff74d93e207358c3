SELECT invoice_month, country, sum(amount)::DOUBLE AS revenue FROM {{history_lines}} GROUP BY ALL
