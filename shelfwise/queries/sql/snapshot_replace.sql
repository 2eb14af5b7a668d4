SELECT 'precios' AS table_name, DATE '2025-03-31' AS snapshot_date, count(*) AS n_rows,
       count(DISTINCT id_comercio) AS n_retailers, sum(productos_precio_lista)::DECIMAL(28, 4) AS price_sum
FROM clean_prices
UNION ALL SELECT 'comercios', DATE '2025-03-31', count(*), count(DISTINCT id_comercio), NULL FROM clean_retailers
UNION ALL SELECT 'sucursales', DATE '2025-03-31', count(*), count(DISTINCT id_comercio), NULL FROM clean_stores
