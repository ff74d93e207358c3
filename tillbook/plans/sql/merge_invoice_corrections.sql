WITH restated AS {{current_corrections}}
SELECT * FROM transaction_history ANTI JOIN restated USING (invoice_no)
UNION ALL
SELECT * EXCLUDE (valid) FROM restated WHERE valid
