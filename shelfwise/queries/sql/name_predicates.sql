SELECT file_id, file_path, name LIKE '%comercio%' AND name NOT LIKE '%sucursal%' AS is_retailer,
       name LIKE '%sucursal%' AS is_stores, name LIKE '%productos%' AS is_prices
FROM (SELECT *, lower(string_split(file_path, '/')[-1]) AS name FROM feed_files)
