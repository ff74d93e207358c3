SELECT unnest(source), reason FROM {{judged_export}} WHERE reason IS NOT NULL
