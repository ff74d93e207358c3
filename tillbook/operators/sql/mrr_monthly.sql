SELECT invoice_month, sum(amount)::DOUBLE AS mrr FROM {{history_lines}} GROUP BY ALL
