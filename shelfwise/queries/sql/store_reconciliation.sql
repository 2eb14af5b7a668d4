SELECT id_comercio, id_bandera, id_sucursal, coalesce(priced, 0) AS n_price_rows, coalesce(listed, 0) AS n_store_rows,
       CASE WHEN listed IS NULL THEN 'prices_only' WHEN priced IS NULL THEN 'listed_only' ELSE 'both' END AS status,
       [id_comercio, id_bandera] IN (
           SELECT [id_comercio, id_bandera] FROM clean_retailers WHERE id_comercio || id_bandera IS NOT NULL
       ) AS has_retailer
FROM (SELECT id_comercio, id_bandera, id_sucursal, count(*) AS priced FROM clean_prices GROUP BY ALL)
FULL JOIN (SELECT id_comercio, id_bandera, id_sucursal, count(*) AS listed FROM clean_stores GROUP BY ALL)
    USING (id_comercio, id_bandera, id_sucursal)
WHERE id_comercio || id_bandera || id_sucursal IS NOT NULL
