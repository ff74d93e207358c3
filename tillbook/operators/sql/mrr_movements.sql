SELECT invoice_month,
       coalesce(sum(spend_before), 0)::DOUBLE AS opening_mrr,
       coalesce(sum(spend) FILTER (cohort_month = invoice_month), 0)::DOUBLE AS new_mrr,
       coalesce(sum(spend) FILTER (spend_before IS NULL AND cohort_month < invoice_month), 0)::DOUBLE
           AS reactivated_mrr,
       coalesce(sum(spend - spend_before) FILTER (spend > spend_before), 0)::DOUBLE AS expansion_mrr,
       coalesce(sum(spend_before - spend) FILTER (spend < spend_before), 0)::DOUBLE AS contraction_mrr,
       coalesce(sum(spend_before) FILTER (spend IS NULL), 0)::DOUBLE AS churned_mrr,
       coalesce(sum(spend), 0)::DOUBLE AS closing_mrr
FROM {{customer_month_changes}}
GROUP BY invoice_month
