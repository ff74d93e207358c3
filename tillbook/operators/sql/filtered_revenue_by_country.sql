SELECT filter_id, country, sum(amount)::DOUBLE AS revenue FROM {{selected_lines}} GROUP BY ALL
