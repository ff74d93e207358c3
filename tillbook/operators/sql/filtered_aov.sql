SELECT filter_id, sum(amount)::DOUBLE / count(DISTINCT invoice_no) AS aov
FROM report_filters
LEFT JOIN {{selected_lines}} USING (filter_id)
GROUP BY filter_id
