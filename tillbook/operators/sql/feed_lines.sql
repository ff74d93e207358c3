-- The cleaned feed with its revenue as a decimal `amount`, so that sums are exact.
SELECT *, line_revenue::DECIMAL(28, 8) AS amount FROM {{clean_messages}}
