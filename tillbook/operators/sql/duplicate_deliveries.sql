SELECT file_id, file_name, received_at,
       first(file_id) OVER (PARTITION BY file_bytes ORDER BY received_at, file_id) AS first_file_id
FROM invoice_workbooks
QUALIFY file_id <> first_file_id
