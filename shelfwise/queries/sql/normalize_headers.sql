SELECT header, column_name, count(DISTINCT file_id) AS n_files FROM upload_headers GROUP BY ALL
