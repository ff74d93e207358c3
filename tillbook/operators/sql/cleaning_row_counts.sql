SELECT count(*) AS raw_rows,
       count(*) FILTER (reason LIKE 'bad%') AS incomplete_rows,
       count(*) FILTER (reason = 'no_customer') AS anonymous_rows,
       count(*) FILTER (reason = 'cancellation') AS cancelled_rows,
       count(*) FILTER (reason LIKE 'non_positive%') AS non_positive_rows,
       count(*) FILTER (reason IS NULL) AS clean_rows
FROM {{judged_export}}
