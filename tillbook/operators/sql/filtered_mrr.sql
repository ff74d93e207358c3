SELECT filter_id, invoice_month, sum(amount)::DOUBLE AS mrr FROM {{selected_lines}} GROUP BY ALL
