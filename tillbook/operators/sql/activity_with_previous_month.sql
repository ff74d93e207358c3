WITH activity AS {{customer_month_spend}}
SELECT invoice_month, customer_id, previous_month,
       EXISTS (
           FROM activity AS earlier
           WHERE earlier.customer_id = later.customer_id AND earlier.invoice_month = later.previous_month
       ) AS returned
FROM activity AS later
