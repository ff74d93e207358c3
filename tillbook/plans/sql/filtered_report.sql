-- The selection statements read report_filters, so the report's one selection takes that name here.
WITH report_filters(filter_id, start_date, end_date, countries) AS (
    VALUES (1, DATE '2023-02-01', DATE '2023-11-01', ['Norvessa', 'Kaldria', 'Ostrevia'])
)
SELECT section, position, label, value
FROM {{export_saved_reports}}
WHERE section NOT IN ('month_choices', 'country_choices')
