SELECT invoice_month, customer_id, previous_month FROM {{activity_with_previous_month}} WHERE returned
