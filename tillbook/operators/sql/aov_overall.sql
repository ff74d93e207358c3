SELECT sum(amount)::DOUBLE / count(DISTINCT (invoice_no, invoice_month, customer_id)) AS aov FROM {{history_lines}}
