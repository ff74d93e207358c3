WITH restated AS {{current_corrections}}, fed AS {{clean_messages}}, exported AS {{clean_transactions}},
loads(stage) AS (VALUES (1), (3), (4)),
appended AS (
    SELECT 1 AS stage, invoice_no, invoice_month, line_revenue FROM transaction_history
    UNION ALL
    SELECT stage, invoice_no, invoice_month, line_revenue FROM exported, loads WHERE stage > 2
    UNION ALL
    SELECT stage, invoice_no, invoice_month, line_revenue FROM fed, loads
), lines AS (
    SELECT stage, invoice_month, line_revenue FROM appended ANTI JOIN restated USING (invoice_no)
    UNION ALL
    SELECT stage, invoice_month, line_revenue FROM restated, loads WHERE valid
    UNION ALL
    SELECT 2, invoice_month, line_revenue FROM exported
)
SELECT stage, invoice_month, count(*) AS line_count, sum(line_revenue::DECIMAL(28, 8))::DOUBLE AS revenue
FROM lines
GROUP BY ALL
