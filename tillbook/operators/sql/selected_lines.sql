-- Every line of the history once for each saved selection that covers it.
SELECT filter_id, line.*
FROM report_filters
JOIN {{history_lines}} AS line
  ON (start_date IS NULL OR invoice_month >= last_day(start_date))
 AND (end_date IS NULL OR invoice_month <= last_day(end_date))
 AND (coalesce(len(countries), 0) = 0 OR (country IS NOT NULL AND list_contains(countries, country)))
