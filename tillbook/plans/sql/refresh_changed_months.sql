WITH restated AS {{current_corrections}}, touched AS (
    SELECT invoice_month FROM transaction_history SEMI JOIN restated USING (invoice_no)
    UNION
    SELECT invoice_month FROM restated WHERE valid
)
SELECT invoice_month, country, sum(line_revenue::DECIMAL(28, 8))::DOUBLE AS revenue,
       invoice_month IN (FROM touched) AS refreshed
FROM {{merge_invoice_corrections}}
GROUP BY invoice_month, country
